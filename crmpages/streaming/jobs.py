"""Streaming jobs.

* ``apply_change_stream`` keeps the current activity table up to date from the
  change feed read as a stream.  Progress lives in the stream checkpoint; the
  changes are appended to a table and merged when read, newest version first,
  so replays after a restart, repeated rows and late rows with older versions
  change nothing.
* ``daily_counts_stream`` counts distinct activities per calendar day and type
  from the activity table read as a stream; no watermark, so no row is ever
  dropped as late, and the deduplication state holds every activity id (use
  the RocksDB state store for large tables).
* ``latest_activity_stream`` keeps, per regarded record, the activity count and
  the newest activity; the streaming aggregate emits changed records only and
  they are appended to the result table, where the newest of each record counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmpages.functions.columns import epoch_micros, id_key
from crmpages.plans.changes import as_state, merge_state, visible
from crmpages.plans.feeds import distinct_activities
from crmpages.sinks.keyed import is_complete
from crmpages.sinks.tables import publish_tables, read_published
from crmpages.sources.readers import table_path
from crmpages.sources.schemas import TABLE_SCHEMAS
from crmpages.streaming.state import append_rows, appended_rows

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None,
                 as_folder: bool = False) -> DataFrame:
    """Read a CRM table as a stream with its declared schema.

    ``<base>/<name>.parquet`` may be a file or a folder; ``as_folder`` reads ``<base>/<name>.parquet`` as a
    directory of files instead (new files become new micro-batches).
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if as_folder:
        return reader.parquet(table_path(base, name))
    # A stream cannot start from the path of a single file; a pattern that
    # matches only the table finds it as a file and as a folder of part files.
    return reader.parquet(f"{base.rstrip('/')}/{name}.parque[t]")


def prefer_rocksdb(spark: SparkSession) -> None:
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


# ---------------------------------------------------------------- change apply


class ChangeApplier:
    """Keeps a snapshot of the activities and the change micro-batches since."""

    def __init__(self, spark: SparkSession, state_root: str):
        self.spark = spark
        self.snapshot_path = f"{state_root.rstrip('/')}/snapshot"
        self.changes_path = f"{state_root.rstrip('/')}/changes"

    def seed(self, activities: DataFrame) -> None:
        """Set the snapshot that the changes build on, once."""
        if not is_complete(self.spark, self.snapshot_path):
            append_rows(distinct_activities(activities), self.snapshot_path)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        append_rows(batch, self.changes_path)

    def state(self) -> DataFrame:
        snapshot = appended_rows(self.spark, self.snapshot_path, TABLE_SCHEMAS["crm_activities"])
        changes = appended_rows(self.spark, self.changes_path, TABLE_SCHEMAS["crm_activity_changes"])
        return merge_state(as_state(snapshot), changes)

    def current(self) -> DataFrame:
        return visible(self.state())


def apply_change_stream(
    spark: SparkSession,
    changes: DataFrame,
    applier: ChangeApplier,
    checkpoint: str,
    batch_fn=None,
):
    """Run the change stream until all available input is applied."""
    fn = batch_fn or applier.apply_batch
    query = (
        changes.writeStream.foreachBatch(fn)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


# ---------------------------------------------------------------- daily counts


def daily_counts(stream: DataFrame) -> DataFrame:
    return (
        stream.dropDuplicates(["activity_id"])
        .where(F.col("created_on").isNotNull())
        .groupBy(F.to_date("created_on").alias("activity_date"), "type_code")
        .agg(F.count(F.lit(1)).alias("activities"))
    )


def daily_counts_stream(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Run to completion; each micro-batch publishes the complete result."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_tables(spark, root, {"activity_daily_counts": batch})

    q = (
        daily_counts(stream).writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return read_published(spark, root, "activity_daily_counts")


# ---------------------------------------------------------------- latest activity


def latest_per_record(stream: DataFrame) -> DataFrame:
    newest = F.when(
        F.col("created_on").isNotNull(),
        F.struct((-epoch_micros("created_on")).alias("t"), F.col("activity_id").alias("id")),
    )
    return (
        stream.dropDuplicates(["activity_id"])
        .where(F.col("regarding_id").isNotNull())
        .groupBy(id_key("regarding_id").alias("regarding_id"))
        .agg(
            F.count(F.lit(1)).alias("activities"),
            F.min_by(F.struct("created_on", "activity_id", "type_code"), newest).alias("_last"),
        )
        .select(
            "regarding_id",
            "activities",
            F.col("_last.created_on").alias("last_created_on"),
            F.col("_last.activity_id").alias("last_activity_id"),
            F.col("_last.type_code").alias("last_type_code"),
        )
    )


def latest_activity_stream(spark: SparkSession, stream: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Run to completion; changed records are appended and merged when read."""
    latest = latest_per_record(stream)
    q = (
        latest.writeStream.outputMode("update").foreachBatch(lambda batch, batch_id: append_rows(batch, root))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    # A record changes only when it gets another activity, so its newest row has the most.
    rows = appended_rows(spark, root, latest.schema)
    newest = rows.groupBy("regarding_id").agg(F.max_by(F.struct(*latest.columns), "activities").alias("newest"))
    return newest.select("newest.*")


# Reference SQL: what each stream holds once all input is read.
ACTIVITY_STREAM_DAILY_COUNTS_SQL = """
SELECT CAST(created_on AS DATE) AS activity_date, type_code, count(*) AS activities
FROM (SELECT DISTINCT activity_id, created_on, type_code FROM crm_activities)
WHERE created_on IS NOT NULL GROUP BY ALL
"""

ENTITY_LATEST_ACTIVITY_STREAM_SQL = """
WITH a AS (SELECT DISTINCT activity_id, upper(regarding_id) AS k, created_on, type_code FROM crm_activities
           WHERE regarding_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY created_on DESC NULLS LAST, activity_id) AS rn,
             count(*) OVER (PARTITION BY k) AS n FROM a)
SELECT k AS regarding_id, n AS activities, created_on AS last_created_on,
       CASE WHEN created_on IS NOT NULL THEN activity_id END AS last_activity_id,
       CASE WHEN created_on IS NOT NULL THEN type_code END AS last_type_code
FROM r WHERE rn = 1
"""
