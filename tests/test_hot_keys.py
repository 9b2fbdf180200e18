"""Hot entities take distributed paths; every result must equal the plain path."""

import pytest
from pyspark.sql import functions as F

from crmpages.config import DEFAULT_SETTINGS
from crmpages.operators.joins import join_on_key
from crmpages.operators.ordering import hot_partitions, newest_first, running_sum_hot, running_sum_plain
from crmpages.operators.skew import find_hot_keys, split_hot, spread_join
from crmpages.plans import analytics as an
from crmpages.plans import histories as h
from crmpages.plans.feeds import contact_feed_internal, distinct_activities
from crmpages.plans.reports import CONTACT_REPORT, OPPORTUNITY_REPORT, build_report
from crmpages.sources import CrmSources

# Small tables are shuffled as large ones would be.
SHUFFLED = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}

HOT = DEFAULT_SETTINGS.with_(hot_key_rows=60, rows_per_task=40)

QUERIES = [
    h.contact_history_rank,
    an.contact_activity_gaps,
    an.activity_type_transitions,
    an.contact_activity_sessions,
    an.contact_activity_rolling_30d,
    h.contact_report_unpivot,
]


def test_threshold_makes_hot_keys(spark, sf01):
    feed = contact_feed_internal(CrmSources(spark, sf01), HOT)
    assert feed.hot and len(feed.parts) == 2


@pytest.mark.parametrize("fn", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_hot_path_equals_plain_path(spark, sf01, fn):
    src = CrmSources(spark, sf01)
    assert sorted(fn(src, HOT).collect()) == sorted(fn(src).collect())


@pytest.mark.parametrize("spec", [CONTACT_REPORT, OPPORTUNITY_REPORT], ids=["contact", "opportunity"])
def test_hot_report_equals_plain_report(spark, sf01, spec):
    src = CrmSources(spark, sf01)
    hot = build_report(spec, src, DEFAULT_SETTINGS.with_(hot_key_rows=30, rows_per_task=25))
    plain = build_report(spec, src)
    assert hot.feed.hot
    assert sorted(map(tuple, hot.report.collect())) == sorted(map(tuple, plain.report.collect()))


def test_any_number_of_hot_keys_is_spread(spark):
    """Far more hot keys than tasks, one of them with a third of all rows."""
    rows = [(f"K{i % 3000}", f"A{i}") for i in range(24_000)] + [("K7", f"B{i}") for i in range(12_000)]
    facts = spark.createDataFrame(rows + [("cold", "C1"), (None, "C2")], "_key string, activity_id string").repartition(8)
    dims = spark.createDataFrame([(f"K{i}", i) for i in range(3000)] + [("cold", -1)], "_key string, n int")
    hot = find_hot_keys(facts, "_key", 5)
    assert len(hot) == 3000 and hot["K7"] == 12_008
    joined = join_on_key(facts, dims, "_key", hot, spread_by="activity_id", rows_per_task=500, how="left")
    plain = facts.join(dims, "_key", "left")
    assert sorted(joined.collect(), key=str) == sorted(plain.collect(), key=str)
    _, hot_rows = split_hot(facts, "_key", hot)
    for setting, value in SHUFFLED.items():
        spark.conf.set(setting, value)
    try:
        spread = spread_join(hot_rows, dims, "_key", hot, 500, "activity_id").withColumn("task", F.spark_partition_id())
        parts = [r["count"] for r in spread.where("_key = 'K7'").groupBy("task").count().collect()]
    finally:
        for setting in SHUFFLED:
            spark.conf.unset(setting)
    assert len(parts) > 4 and max(parts) < 6_000

    order = newest_first("activity_id", "activity_id")
    ranked = running_sum_hot(hot_rows, "_key", order, "rank", None, hot_partitions(hot, 3000))
    want = running_sum_plain(hot_rows, "_key", order, "rank")
    assert sorted(ranked.collect()) == sorted(want.collect())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_removes_copies_of_facts(spark, how):
    rows = [("K1", "a"), ("K1", "b"), ("K2", "c"), ("K9", "d"), (None, "e")]
    facts = spark.createDataFrame(rows * 3, "_key string, activity_id string").repartition(4)
    dims = spark.createDataFrame([("K1", 1), ("K2", 2)], "_key string, n int")
    want = sorted(facts.distinct().join(dims, "_key", how).collect(), key=str)
    for hot in ({}, {"K1": 6}):
        got = join_on_key(facts, dims, "_key", hot, spread_by="activity_id", rows_per_task=2, how=how, distinct=distinct_activities)
        assert sorted(got.collect(), key=str) == want
