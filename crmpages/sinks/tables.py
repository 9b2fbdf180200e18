"""Versioned tables with an append-only commit log.

A run writes each table into a fresh folder ``<root>/<table>/run=<id>`` and,
only once every table of the run is written and validated, appends one commit
row per table to ``<root>/_commits``.  Readers resolve a table through the
newest commit, so they never see a half-written table, and never a mix of two
runs: tables committed together carry the same run id.  A run stopped midway
leaves an orphan folder that no commit points to; running again writes a new
folder and commits it, giving the same content as one uninterrupted run.
Old run folders are left in place for the operator to expire.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMMITS = "_commits"


def new_run_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def table_folder(root: str, table: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/{table}/run={run_id}"


def write_version(df: DataFrame, root: str, table: str, run_id: str, partition_by: list[str] | None = None,
                  sort_within: list | None = None) -> str:
    path = table_folder(root, table, run_id)
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def commit(spark: SparkSession, root: str, run_id: str, tables: list[str]) -> None:
    log = _log(spark, root)
    latest = log.agg(F.max("committed_at")).first()[0] if log else None
    now = max(time.time_ns(), (latest or 0) + 1)  # later than all others, even if this machine's clock is behind
    rows = [(now, run_id, t) for t in tables]
    log = spark.createDataFrame(rows, "committed_at long, run_id string, table_name string")
    log.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/{COMMITS}")


def publish_tables(
    spark: SparkSession,
    root: str,
    tables: dict[str, DataFrame],
    validate: Callable[[dict[str, DataFrame]], None] | None = None,
    run_id: str | None = None,
    partition_by: dict[str, list[str]] | None = None,
) -> str:
    """Write every table, validate the written copies, then commit them together."""
    run_id = run_id or new_run_id()
    written = {}
    for name, df in tables.items():
        path = write_version(df, root, name, run_id, (partition_by or {}).get(name))
        written[name] = spark.read.schema(df.schema).parquet(path)
    if validate is not None:
        validate(written)
    commit(spark, root, run_id, list(tables))
    return run_id


def _log(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{root.rstrip('/')}/{COMMITS}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def current_run(spark: SparkSession, root: str, table: str) -> str | None:
    log = _log(spark, root)
    if log is None:
        return None
    row = log.where(F.col("table_name") == table).orderBy(F.col("committed_at").desc()).limit(1).collect()
    return row[0]["run_id"] if row else None


def read_published(spark: SparkSession, root: str, table: str, schema: StructType | None = None) -> DataFrame:
    """The committed version of a table.  A table split into folders needs its
    ``schema``, as it has no file to tell it when it is empty."""
    run_id = current_run(spark, root, table)
    if run_id is None:
        raise FileNotFoundError(f"no committed version of {table} under {root}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_folder(root, table, run_id))
