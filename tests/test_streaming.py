import os
import tempfile

import pytest
from pyspark.sql import functions as F

from crmpages import jobs
from crmpages.plans.changes import merged_activities
from crmpages.sources import CrmSources
from crmpages.streaming import jobs as sj
from tests.helpers import assert_same_rows, duck


class Stop(RuntimeError):
    pass


def _split_changes(spark, src, parts):
    folder = tempfile.mkdtemp(prefix="changes-")
    (src.activity_changes.withColumn("_r", F.rand(11)).orderBy("_r").drop("_r")
     .repartition(parts).write.mode("overwrite").parquet(f"{folder}/crm_activity_changes.parquet"))
    return folder


def test_change_stream_survives_a_stop(spark, sf001):
    src = CrmSources(spark, sf001)
    folder = _split_changes(spark, src, 4)
    stream = sj.stream_table(spark, folder, "crm_activity_changes", max_files_per_trigger=1, as_folder=True)
    applier = sj.ChangeApplier(spark, tempfile.mkdtemp(prefix="state-"))
    applier.seed(src.activities)
    ckpt = tempfile.mkdtemp(prefix="ckpt-")

    def crash_after_second(batch, batch_id):
        applier.apply_batch(batch, batch_id)
        if batch_id == 1:
            raise Stop("stopped after the state commit, before the stream commit")

    with pytest.raises(Exception):
        sj.apply_change_stream(spark, stream, applier, ckpt, batch_fn=crash_after_second)
    # Restart from the checkpoint: batch 1 is replayed, the rest follow.
    stream = sj.stream_table(spark, folder, "crm_activity_changes", max_files_per_trigger=1, as_folder=True)
    sj.apply_change_stream(spark, stream, applier, ckpt)
    want = sorted(merged_activities(src).collect())
    assert sorted(applier.current().collect()) == want


def test_an_unreadable_file_loses_no_earlier_rows(spark, sf001):
    src = CrmSources(spark, sf001)
    root = tempfile.mkdtemp(prefix="state-")
    applier = sj.ChangeApplier(spark, root)
    applier.seed(src.activities)
    # Made up for the test: files that are not Parquet, there for a while.
    broken = [os.path.join(folder, "part-broken.parquet") for folder, _, _ in os.walk(root)]
    for path in broken:
        with open(path, "w") as file:
            file.write("not a table")
    applier.apply_batch(src.activity_changes, 0)
    for path in broken:
        os.remove(path)
    assert sorted(applier.current().collect()) == sorted(merged_activities(src).collect())


def test_daily_counts_stream(spark, sf001):
    stream = sj.stream_table(spark, sf001, "crm_activities")
    out = sj.daily_counts_stream(spark, stream, tempfile.mkdtemp(), tempfile.mkdtemp())
    assert_same_rows(out.select("activity_date", "type_code", "activities"), duck(sf001),
                     sj.ACTIVITY_STREAM_DAILY_COUNTS_SQL)


def test_latest_activity_stream(spark, sf001):
    stream = sj.stream_table(spark, sf001, "crm_activities")
    out = sj.latest_activity_stream(spark, stream, tempfile.mkdtemp(), tempfile.mkdtemp())
    assert_same_rows(out, duck(sf001), sj.ENTITY_LATEST_ACTIVITY_STREAM_SQL)


def _split_activities(spark, src, parts):
    folder = tempfile.mkdtemp(prefix="acts-")
    (src.activities.withColumn("_r", F.rand(13)).orderBy("_r").drop("_r")
     .repartition(parts).write.mode("errorifexists").parquet(f"{folder}/crm_activities.parquet"))
    return folder


def test_streams_do_not_depend_on_batch_split(spark, sf001):
    src = CrmSources(spark, sf001)
    folder = _split_activities(spark, src, 5)
    daily = sj.daily_counts_stream(
        spark, sj.stream_table(spark, folder, "crm_activities", max_files_per_trigger=1, as_folder=True),
        tempfile.mkdtemp(), tempfile.mkdtemp())
    assert_same_rows(daily.select("activity_date", "type_code", "activities"), duck(sf001),
                     sj.ACTIVITY_STREAM_DAILY_COUNTS_SQL)
    latest = sj.latest_activity_stream(
        spark, sj.stream_table(spark, folder, "crm_activities", max_files_per_trigger=2, as_folder=True),
        tempfile.mkdtemp(), tempfile.mkdtemp())
    assert_same_rows(latest, duck(sf001), sj.ENTITY_LATEST_ACTIVITY_STREAM_SQL)


def test_stream_reads_tables_stored_as_files_and_as_folders(spark, sf001, tmp_path):
    whole = spark.read.parquet(os.path.join(sf001, "crm_activities.parquet"))
    whole.repartition(3).write.parquet(str(tmp_path / "crm_activities.parquet"))
    for i, base in enumerate((sf001, str(tmp_path))):
        stream = sj.stream_table(spark, base, "crm_activities")
        query = stream.writeStream.format("memory").queryName(f"layout{i}").trigger(availableNow=True)
        query.option("checkpointLocation", str(tmp_path / f"progress{i}")).start().awaitTermination()
        assert spark.table(f"layout{i}").count() == whole.count()


def test_registered_streams_go_on_where_they_stopped(spark, sf001, tmp_path):
    """New files are added to what earlier calls counted and applied."""
    src, base = CrmSources(spark, sf001), str(tmp_path)
    for name in ("crm_activities", "crm_activity_changes"):
        half = src.table(name).where(F.xxhash64("activity_id") % 2 == 0)
        half.write.parquet(f"{base}/{name}.parquet")
    first = jobs.activity_stream_daily_counts(spark, base).agg(F.sum("activities")).first()[0]
    before = jobs.activity_change_stream_apply(spark, base).count()
    for name in ("crm_activities", "crm_activity_changes"):
        rest = src.table(name).where(F.xxhash64("activity_id") % 2 != 0)
        rest.write.mode("append").parquet(f"{base}/{name}.parquet")
    counts = jobs.activity_stream_daily_counts(spark, base)
    assert counts.agg(F.sum("activities")).first()[0] > first
    assert_same_rows(counts, duck(sf001), sj.ACTIVITY_STREAM_DAILY_COUNTS_SQL)
    changed = src.activity_changes.where((F.xxhash64("activity_id") % 2 != 0) & (F.lower("change_type") != "delete"))
    assert jobs.activity_change_stream_apply(spark, base).count() > before
    assert changed.join(jobs.activity_change_stream_apply(spark, base), "activity_id", "left_semi").count() > 0


def test_a_second_merge_replaces_the_first(spark, sf001):
    first, second = (sorted(jobs.activity_change_merge(spark, sf001).collect()) for _ in range(2))
    assert first == second
