import os
import tempfile

import pytest
from pyspark.sql import functions as F

from crmpages.plans import reports as r
from crmpages.plans import run, validation
from crmpages.sources import CrmSources, SchemaMismatch
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_source_validation_matches_sql(spark, folder, request):
    base = request.getfixturevalue(folder)
    assert_same_rows(validation.crm_source_validation(CrmSources(spark, base)), duck(base),
                     validation.CRM_SOURCE_VALIDATION_SQL)


def test_schema_mismatch_fails(spark):
    folder = tempfile.mkdtemp(prefix="bad-")
    spark.createDataFrame([("x", 1)], "owner_id string, name int").write.parquet(f"{folder}/crm_owners.parquet")
    with pytest.raises(SchemaMismatch):
        validation.crm_source_validation(CrmSources(spark, folder)).collect()


def test_column_violations_brute_force(spark, odd):
    src = CrmSources(spark, odd)
    got = {(x.report, x.column_name): (x.nulls, x.over_width) for x in r.report_column_violations(src).collect()}
    for spec in (r.CONTACT_REPORT, r.OPPORTUNITY_REPORT):
        rows = r.report_header_rows(spec, src).collect()
        for h in spec.header:
            vals = [row[h.name] for row in rows]
            nulls = sum(v is None for v in vals) if h.required else 0
            over = sum(v is not None and len(v.rstrip(" ")) > h.width for v in vals) if h.width else 0
            assert got[(spec.kind, h.name)] == (nulls, over)
    assert sum(n for n, _ in got.values()) > 0


def test_reports_run_publishes_valid_pair(spark, odd):
    src = CrmSources(spark, odd)
    root = tempfile.mkdtemp(prefix="reports-")
    out = {x.procedure: x for x in run.activity_reports_run(src, root).collect()}
    c = r.summary_counts(r.CONTACT_REPORT, src)
    o = r.summary_counts(r.OPPORTUNITY_REPORT, src)
    for key, counts in (("Activity per Contact", c), ("Activity per Opportunity", o)):
        row = out[key]
        assert (row.paged_rows, row.activities, row.longest_history, row.inactive_entities) == (
            counts.paged_rows, counts.activities, counts.longest, counts.inactive)
    report = run.read_report(spark, root, r.OPPORTUNITY_REPORT)
    assert report.where(F.col("status").isNull()).count() == 0
    assert report.count() == out["Activity per Opportunity"].paged_rows + out["Activity per Opportunity"].inactive_entities


def test_a_report_without_a_required_name_is_refused_before_writing(spark, odd):
    src = CrmSources(spark, odd)
    nameless = src.opportunities.withColumn("name", F.lit(None).cast("string"))  # made up for the test
    root = tempfile.mkdtemp(prefix="reports-")
    with pytest.raises(run.ReportValidationError, match="opportunity.opportunity"):
        run.activity_reports_run(src.with_table("crm_opportunities", nameless), root)
    assert os.listdir(root) == []


def test_names_are_measured_before_clipping(spark, sf001):
    src = CrmSources(spark, sf001)
    long = src.activities.withColumn("regarding_name", F.lit("x" * 301))  # made up for the test
    got = r.report_column_violations(src.with_table("crm_activities", long))
    pages = r.summary_counts(r.CONTACT_REPORT, src).paged_rows
    assert got.where("report = 'contact' and column_name = 'contact'").first().over_width == pages > 0
