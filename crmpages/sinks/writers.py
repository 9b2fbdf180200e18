"""Plain writers for readers outside the versioned layout."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crmpages.sinks.keyed import folder_names, is_complete


def pad_to(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns of ``schema`` in its order; columns ``df`` lacks are typed NULLs."""
    have = set(df.columns)
    return df.select(*[
        F.col(f.name).cast(f.dataType).alias(f.name) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def replace_table(df: DataFrame, root: str, name: str) -> str:
    """Full refresh of table ``name`` under ``root``, possibly with another
    width: a new committed version replaces the old one for readers
    (``read_published``); earlier versions stay until an operator expires them."""
    from crmpages.sinks.tables import publish_tables

    return publish_tables(df.sparkSession, root, {name: df})


def append_rows(df: DataFrame, path: str, schema: StructType) -> None:
    """Append rows that fill only some columns; the rest are typed NULLs."""
    pad_to(df, schema).write.mode("append").parquet(path)


def write_clustered(df: DataFrame, table: str, key: str, sort_cols: list[str], buckets: int, path: str) -> None:
    """Save a catalog table bucketed by ``key`` and sorted within buckets, so
    lookups by ``key`` read one bucket and joins by it need no shuffle."""
    folder = f"{path}/buckets={buckets}-{uuid.uuid4().hex[:8]}"
    (df.repartition(buckets, key).write.mode("errorifexists").format("parquet").bucketBy(buckets, key)
     .sortBy(*sort_cols).option("path", folder).saveAsTable(table))


def open_clustered(spark: SparkSession, table: str, path: str, key: str, sort_cols: list[str]) -> DataFrame | None:
    """A table written by ``write_clustered``, registered again if this session's
    catalog does not know it; None if it was not written, or not to the end."""
    names = [n for n in folder_names(spark, path) if n.startswith("buckets=")]
    done = [n for n in names if is_complete(spark, f"{path}/{n}")]
    if not done:
        return None
    if not spark.catalog.tableExists(table):
        location = f"{path}/{done[0]}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(location).schema)
        spark.sql(
            f"CREATE TABLE `{table}` ({columns}) USING parquet CLUSTERED BY (`{key}`) "
            f"SORTED BY ({', '.join(sort_cols)}) INTO {done[0].removeprefix('buckets=').split('-')[0]} BUCKETS LOCATION '{location}'"
        )
    return spark.table(table)
