import tempfile

import pytest
from pyspark.sql import functions as F

from crmpages.plans import changes as c
from crmpages.plans.reports import CONTACT_REPORT, build_report
from crmpages.sinks.tables import publish_tables, read_published
from crmpages.sources import CrmSources
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_merge_matches_sql(spark, folder, request):
    base = request.getfixturevalue(folder)
    root = tempfile.mkdtemp(prefix="merge-")
    src = CrmSources(spark, base)
    assert_same_rows(c.activity_change_merge(src, root), duck(base), c.ACTIVITY_CHANGE_MERGE_SQL)
    assert_same_rows(c.activity_snapshot_clean(src, root), duck(base), c.ACTIVITY_SNAPSHOT_CLEAN_SQL)
    assert_same_rows(c.change_feed_stale_rows(src), duck(base), c.CHANGE_FEED_STALE_ROWS_SQL)


def test_merge_is_idempotent_and_order_free(spark, sf001):
    src = CrmSources(spark, sf001)
    once = c.merged_activities(src)
    changes = src.activity_changes
    twice = c.merge_changes(c.merge_changes(src.activities, changes), changes.orderBy(F.rand(7)))
    doubled = c.merge_changes(src.activities, changes.unionByName(changes))
    split_a, split_b = changes.randomSplit([0.5, 0.5], seed=3)
    in_steps = c.visible(c.merge_state(c.merge_state(c.as_state(src.activities), split_b), split_a))
    want = sorted(once.collect())
    assert sorted(twice.collect()) == want
    assert sorted(doubled.collect()) == want
    assert sorted(in_steps.collect()) == want


def test_publish_keeps_runs_apart(spark):
    root = tempfile.mkdtemp(prefix="pub-")
    a = spark.range(3).withColumn("v", F.lit("a"))
    b = spark.range(5).withColumn("v", F.lit("b"))
    publish_tables(spark, root, {"t1": a, "t2": a})

    def refuse(_):
        raise ValueError("invalid")

    with pytest.raises(ValueError):
        publish_tables(spark, root, {"t1": b, "t2": b}, validate=refuse)
    assert read_published(spark, root, "t1").count() == 3
    publish_tables(spark, root, {"t1": b, "t2": b})
    assert read_published(spark, root, "t1").count() == 5
    assert read_published(spark, root, "t2").count() == 5


def test_report_change_pages_brute_force(spark, sf001):
    src = CrmSources(spark, sf001)
    got = {(r.contact_id, r.range): r.change for r in c.report_change_pages(src).collect()}
    new_src = src.with_table("crm_activities", c.merged_activities(src))
    old = build_report(CONTACT_REPORT, src, n_slots=50).report.collect()
    new = build_report(CONTACT_REPORT, new_src, n_slots=50).report.collect()
    o = {(r.contact_id, r.range): tuple(r) for r in old}
    n = {(r.contact_id, r.range): tuple(r) for r in new}
    want = {}
    for k in o.keys() | n.keys():
        if k not in o:
            want[k] = "added"
        elif k not in n:
            want[k] = "removed"
        elif o[k] != n[k]:
            want[k] = "changed"
    assert got == want
    assert want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_change_pages_matches_sql(spark, folder, request):
    base = request.getfixturevalue(folder)
    assert_same_rows(c.report_change_pages(CrmSources(spark, base)), duck(base), c.REPORT_CHANGE_PAGES_SQL)
