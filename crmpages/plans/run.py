"""The report run: build both wide reports from the raw tables, validate
them, publish them together and return both run summaries.

Nothing is written unless both reports keep their column rules.  Both tables
are then written as new versions and committed in one step, so readers never see
a half-written report or a pair of reports from different runs, and a rerun
after a stop simply writes and commits a fresh pair (see ``crmpages.sinks.tables``).
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmpages.config import DEFAULT_SETTINGS, ReportSettings
from crmpages.plans.reports import (
    CONTACT_REPORT,
    OPPORTUNITY_REPORT,
    ReportBuild,
    ReportSpec,
    build_report,
    elapsed_text,
    header_violations,
)
from crmpages.sinks.tables import publish_tables, read_published
from crmpages.sources.readers import CrmSources

REPORT_TABLES = {"contact": "contact_activity_report", "opportunity": "opportunity_activity_report"}
QUARANTINE_TABLE = "opportunity_report_quarantine"


class ReportValidationError(ValueError):
    """A report would break its column rules; nothing was written."""


def validate(builds: dict[str, ReportBuild]) -> None:
    """Refuses reports with a required header value missing or a value too long.
    Reads headers only: the slots are pruned from the plan."""
    problems = []
    for spec in (CONTACT_REPORT, OPPORTUNITY_REPORT):
        headers = builds[spec.kind].report.select(*spec.header_names)
        bad = header_violations(headers, spec).where((F.col("nulls") > 0) | (F.col("over_width") > 0)).collect()
        problems += [f"{spec.kind}.{r.column_name}: {r.nulls} NULL, {r.over_width} too long" for r in bad]
    if problems:
        raise ReportValidationError("; ".join(problems))


def activity_reports_run(src: CrmSources, root: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    started = time.time()
    builds = {spec.kind: build_report(spec, src, settings) for spec in (CONTACT_REPORT, OPPORTUNITY_REPORT)}
    validate(builds)
    tables = {REPORT_TABLES[k]: b.report for k, b in builds.items()}
    tables[QUARANTINE_TABLE] = builds["opportunity"].quarantine
    publish_tables(src.spark, root, tables)
    rows = []
    for spec in (CONTACT_REPORT, OPPORTUNITY_REPORT):
        written = read_published(src.spark, root, REPORT_TABLES[spec.kind])
        counts = written.agg(
            F.count_if(F.col("range").isNotNull()).alias("paged"), F.count_if(F.col("range").isNull()).alias("inactive")
        ).first()
        prof = builds[spec.kind].profile
        rows.append((spec.procedure, int(counts["paged"]), prof.activities, prof.longest, int(counts["inactive"])))
    elapsed = elapsed_text(time.time() - started)
    return src.spark.createDataFrame(
        [r + (elapsed,) for r in rows],
        "procedure string, paged_rows int, activities int, longest_history int, inactive_entities int, elapsed string",
    )


def read_report(spark: SparkSession, root: str, spec: ReportSpec) -> DataFrame:
    """The committed version of a report."""
    return read_published(spark, root, REPORT_TABLES[spec.kind])
