"""The history of activities.  All ids and texts below are made up for the tests."""

import datetime as dt

from crmpages.config import DEFAULT_SETTINGS
from crmpages.plans.changes import merged_activities
from crmpages.plans.versions import ACTIVITY_VERSION_HISTORY_SQL, activity_version_history, update_history
from crmpages.sinks.keyed import KeyedTable
from crmpages.sources import CrmSources
from crmpages.sources.schemas import TABLE_SCHEMAS
from tests.helpers import assert_same_rows, duck

DAY = dt.datetime(2014, 3, 1)


def day(n):
    return DAY + dt.timedelta(days=n)


def sources(spark, activities, changes):
    acts = [(i, "c1", "Name", "U1", DAY, day(v), v, 4210, 1, "s", f"{i}{v}") for i, v in activities]
    feed = [(i, v, kind, day(v), "c1", "Name", "U1", DAY, 4210, 1, "s", f"{i}{v}") for i, v, kind in changes]
    tables = {"crm_activities": acts, "crm_activity_changes": feed}
    return CrmSources(spark, None, overrides={k: spark.createDataFrame(v, TABLE_SCHEMAS[k]) for k, v in tables.items()})


def spans(history):
    return {(r["activity_id"], r["version_number"]): (r["valid_from"], r["valid_to"], r["is_current"]) for r in history.collect()}


def test_late_versions_and_deletes_close_the_right_span(spark, tmp_path):
    path = str(tmp_path / "history")
    first = sources(spark, [("A", 5), ("A", 5), ("B", 1)], [("A", 9, "Update"), ("B", 3, "DELETE"), ("B", 3, "DELETE")])
    assert spans(activity_version_history(first, path)) == {
        ("A", 5): (day(5), day(9), False), ("A", 9): (day(9), None, True), ("B", 1): (day(1), day(3), False),
    }
    late = sources(spark, [("A", 5), ("B", 1)], [("A", 7, "update"), ("B", 6, "create"), ("A", 5, "update")])
    assert spans(activity_version_history(late, path)) == {
        ("A", 5): (day(5), day(7), False), ("A", 7): (day(7), day(9), False), ("A", 9): (day(9), None, True),
        ("B", 1): (day(1), day(3), False), ("B", 6): (day(6), None, True),
    }


def test_same_changes_again_add_nothing(spark, sf001, tmp_path):
    src, table = CrmSources(spark, sf001), KeyedTable(spark, str(tmp_path / "history"), "activity_id")
    history = activity_version_history(src, table.path)
    assert_same_rows(history, duck(sf001), ACTIVITY_VERSION_HISTORY_SQL)
    assert table.runs() == [1]
    assert update_history(src, table) == 0 and table.runs() == [1]
    current = {(r["activity_id"], r["version_number"]) for r in history.where("is_current").collect()}
    assert current == {(r["activity_id"], r["version_number"]) for r in merged_activities(src).collect()}


def test_one_activity_with_many_versions_is_spread(spark, tmp_path):
    changes = [("A", v, "update") for v in range(200)] + [("B", 1, "update")]
    src = sources(spark, [], changes)
    settings = DEFAULT_SETTINGS.with_(hot_key_rows=50, rows_per_task=40)
    got = spans(activity_version_history(src, str(tmp_path / "spread"), settings))
    assert got == spans(activity_version_history(src, str(tmp_path / "plain")))


def test_a_stopped_run_does_not_count(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), "k")
    rows = lambda values: spark.createDataFrame(values, "k string, v int")
    table.replace(rows([("a", 1), ("a", 2), ("b", 1)]))
    (tmp_path / "t" / "run=2").mkdir()  # left behind without its mark of success
    assert table.runs() == [1]
    table.replace(rows([("a", 3), ("c", 1)]))
    assert table.runs() == [1, 3]
    assert sorted(map(tuple, table.read().collect())) == [("a", 3), ("b", 1), ("c", 1)]
