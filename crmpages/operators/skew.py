"""Hot keys: the entities that hold a large share of all activities.

A shared inbox or a framework deal can be regarded by a third of all rows.  A
plain shuffle on such a key sends all of its rows to one task, so the jobs
find these keys first with a cheap pre-aggregated count and spread them out.
There can be at most (all rows / threshold) of them, whatever the data: half a
million, some 25 MB, among 10^12 rows at the default threshold.  That bounds the
table of keys and counts that is broadcast to tell their rows from the others.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def find_hot_keys(df: DataFrame, key: str, threshold: int, rows: Column | None = None) -> dict[str, int]:
    """All keys with more than ``threshold`` rows, with their row counts.  If ``df``
    is counted already, ``rows`` says how many rows each of its rows stands for."""
    size = F.count("*") if rows is None else F.sum(rows)
    counts = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_k")).agg(size.alias("_n"))
    return {r["_k"]: int(r["_n"]) for r in counts.where(F.col("_n") > threshold).collect()}


def split_hot(df: DataFrame, key: str, hot: dict[str, int] | None) -> tuple[DataFrame, DataFrame | None]:
    """(cold rows, hot rows); hot rows are None when there is no hot key."""
    if not hot:
        return df, None
    keys = F.broadcast(df.sparkSession.createDataFrame([(k,) for k in hot], f"`{key}` string"))
    return df.join(keys, key, "left_anti"), df.join(keys, key, "left_semi")


def spread_join(hot_rows: DataFrame, dims: DataFrame, key: str, hot: dict[str, int], rows_per_task: int,
                spread_by: str, how: str = "inner") -> DataFrame:
    """Join the rows of all hot keys with dimension rows in one shuffle.

    A key with n rows is split into n / ``rows_per_task`` parts by a hash of the
    column ``spread_by``, which tells its rows apart, and its dimension rows are
    repeated once for each part.
    """
    splits = [(k, max(1, math.ceil(n / max(1, rows_per_task)))) for k, n in hot.items()]
    splits = F.broadcast(hot_rows.sparkSession.createDataFrame(splits, f"`{key}` string, _parts int"))
    facts = hot_rows.join(splits, key).withColumn("_part", F.pmod(F.xxhash64(spread_by), F.col("_parts")).cast("int"))
    copies = dims.join(splits, key).withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    return facts.drop("_parts").join(copies.drop("_parts"), [key, "_part"], how).drop("_part")


def union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
