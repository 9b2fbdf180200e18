import tempfile

from pyspark.sql import functions as F

from crmpages.operators.filters import select_page
from crmpages.plans.reports import CONTACT_REPORT, build_report
from crmpages.sinks import append_rows, read_published, replace_table, write_clustered
from crmpages.sources import CrmSources


def test_replace_and_append_with_narrower_rows(spark, sf001):
    folder = tempfile.mkdtemp(prefix="sink-")
    report = build_report(CONTACT_REPORT, CrmSources(spark, sf001)).report
    replace_table(report, folder, "r")
    wide = read_published(spark, folder, "r")
    replace_table(report.select(*report.columns[:13]), folder, "r")
    narrow = read_published(spark, folder, "r")
    assert len(wide.columns) > len(narrow.columns) == 13
    append_rows(spark.createDataFrame([("X1",)], "contact_id string"), f"{folder}/plain", narrow.schema)
    row = select_page(spark.read.parquet(f"{folder}/plain"), "contact_id", "X1", None).first()
    assert row.contact_id == "X1" and row.owner is None and row["1 Created On"] is None


def test_write_clustered_and_lookup(spark, sf001):
    folder = tempfile.mkdtemp(prefix="clustered-")
    report = build_report(CONTACT_REPORT, CrmSources(spark, sf001)).report
    write_clustered(report, "contact_report_clustered", "contact_id", ["range"], 4, folder)
    table = spark.table("contact_report_clustered")
    some = report.where(F.col("range") == 1).first()
    got = select_page(table, "contact_id", some.contact_id, 1).collect()
    assert [tuple(r) for r in got] == [tuple(some)]
