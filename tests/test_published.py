"""Lookup in the published contact report, and reports refreshed in part."""

import pytest
from pyspark.sql import functions as F

from crmpages.plans import published
from crmpages.plans.changes import merged_activities
from crmpages.plans.reports import CONTACT_REPORT, OPPORTUNITY_REPORT, contact_activity_report
from crmpages.sources import CrmSources
from tests.helpers import assert_same_rows, duck


@pytest.fixture(scope="module")
def lookup_root(tmp_path_factory):
    return str(tmp_path_factory.mktemp("lookup"))


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def indent(line):
    return len(line) - len(line.lstrip(" :+-"))


def test_briefing_equals_sql(spark, sf01, lookup_root):
    got = published.open_deal_contact_briefing(CrmSources(spark, sf01), lookup_root)
    assert_same_rows(got, duck(sf01), published.OPEN_DEAL_CONTACT_BRIEFING_SQL)


def test_join_reads_the_buckets_without_a_shuffle(spark, sf01, lookup_root):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(published.open_deal_contact_briefing(CrmSources(spark, sf01), lookup_root))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    lines = text.splitlines()
    at = next(i for i, line in enumerate(lines) if "Scan parquet" in line and "contact_report_" in line)
    assert "Bucketed: true" in lines[at]
    depth, above = indent(lines[at]), []
    while "SortMergeJoin" not in lines[at]:  # up to the join that reads the report
        at -= 1
        if indent(lines[at]) < depth:
            depth = indent(lines[at])
            above.append(lines[at])
    assert not any("Exchange" in line for line in above), above


def test_one_contact_opens_one_bucket(spark, sf01, lookup_root):
    report = published.published_contact_report(CrmSources(spark, sf01), lookup_root)
    contact = report.where("range = 2").first()["contact_id"]
    page = published.contact_page(report, contact.lower(), 2)
    # Plans name the buckets they read only with this setting; the others are skipped either way.
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    try:
        named = published.contact_page(report, contact, 2)._jdf.queryExecution()
        details = spark._jvm.PythonSQLUtils.explainString(named, "formatted")
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
    assert "SelectedBucketsCount: 1 out of 8" in details
    assert [(r["contact_id"], r["range"]) for r in page.collect()] == [(contact, 2)]


def test_published_report_is_opened_again(spark, sf01, lookup_root):
    src = CrmSources(spark, sf01)
    first = published.published_contact_report(src, lookup_root)
    name = next(t.name for t in spark.catalog.listTables() if t.name.startswith("contact_report_"))
    before = first.inputFiles()
    spark.sql(f"DROP TABLE {name}")  # another session does not know the table; its files stay
    again = published.published_contact_report(src, lookup_root)
    assert sorted(again.inputFiles()) == sorted(before)
    wide = published.laid_out(again, 50)
    plain = contact_activity_report(src).select(*wide.columns)
    assert wide.exceptAll(plain).isEmpty() and wide.count() == plain.count()


def test_refresh_equals_a_full_build(spark, sf01, tmp_path):
    src, root = CrmSources(spark, sf01), str(tmp_path)
    got = published.activity_reports_refresh(src, root)
    assert_same_rows(got, duck(sf01), published.ACTIVITY_REPORTS_REFRESH_SQL)
    after = src.with_table("crm_activities", merged_activities(src))
    for spec in (CONTACT_REPORT, OPPORTUNITY_REPORT):
        table = published.refreshed_report(spark, root, spec)
        full = published.report_pages(spec, after).select(*table.columns)
        assert table.exceptAll(full).isEmpty() and table.count() == full.count()
        # Only touched records were written again, and a rerun writes nothing.
        rows = spark.read.option("basePath", f"{root}/{spec.kind}").parquet(f"{root}/{spec.kind}/run=2")
        touched = published.touched_records(src).select(F.col("_key").alias(spec.id_column))
        assert 0 < rows.count() and rows.join(touched, spec.id_column, "left_anti").isEmpty()
    again = published.activity_reports_refresh(src, root)
    assert again.count() == got.count()
    assert not any((tmp_path / spec.kind / "run=3").exists() for spec in (CONTACT_REPORT, OPPORTUNITY_REPORT))
