"""Ordered numbering and running sums within a key, safe for hot keys.

Spark has no distributed prefix sum: a window partitioned by key sorts each
key's rows in one task.  That is fine for ordinary entities, but one shared
inbox can hold a third of all activities.  Rows of hot keys are therefore
ranged by the full sort key over many tasks, and each task's running sum is
shifted by the totals of the same key in the tasks before it:

1. range-partition the hot rows on (key, order) and sort within partitions;
2. checkpoint that layout to the shared checkpoint folder, so partition ids
   stay fixed if an executor is lost and its tasks rerun;
3. running sum within (partition, key) by a window; every such group holds at
   most one partition of rows;
4. per (partition, key) totals, turned into offsets by a window over the key's
   partitions (bounded by the partition count), broadcast back (at most
   partitions + hot keys rows) and added.

Cold keys take the plain window.  The result is exact either way.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmpages.operators.skew import split_hot, union_all
from crmpages.session import ensure_checkpoint_dir

_FRAME = (Window.unboundedPreceding, Window.currentRow)


def _plain(df: DataFrame, key: str, order: list[Column], out: str, weight: str | None) -> DataFrame:
    w = Window.partitionBy(key).orderBy(*order)
    if weight is None:
        return df.withColumn(out, F.row_number().over(w).cast("long"))
    return df.withColumn(out, F.sum(weight).over(w.rowsBetween(*_FRAME)).cast("long"))


def _distributed(
    df: DataFrame, key: str, order: list[Column], out: str, weight: str | None, n_parts: int
) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    w_col = F.col(weight) if weight else F.lit(1).cast("long")
    laid = (
        df.withColumn("_w", w_col)
        .repartitionByRange(n_parts, F.col(key), *order)
        .sortWithinPartitions(F.col(key), *order)
        .checkpoint(eager=True)
        .withColumn("_pid", F.spark_partition_id())
    )
    local = laid.withColumn(
        "_local", F.sum("_w").over(Window.partitionBy("_pid", key).orderBy(*order).rowsBetween(*_FRAME))
    )
    totals = laid.groupBy("_pid", key).agg(F.sum("_w").alias("_t"))
    offsets = totals.select(
        "_pid",
        key,
        F.coalesce(
            F.sum("_t").over(Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    return (
        local.join(F.broadcast(offsets), ["_pid", key])
        .withColumn(out, (F.col("_local") + F.col("_off")).cast("long"))
        .drop("_w", "_pid", "_local", "_off")
    )


def running_sum_parts(
    df: DataFrame,
    key: str,
    order: list[Column],
    out: str,
    weight: str | None = None,
    hot: dict[str, int] | None = None,
    rows_per_task: int = 1_000_000,
) -> list[DataFrame]:
    """Inclusive running sum of ``weight`` (row number when None) within
    ``key`` in ``order``, as a list of parts: cold keys first, then hot keys.

    Keeping the parts apart lets later per-key steps reuse the cold part's
    hash partitioning instead of shuffling the union again.
    """
    cold, hot_rows = split_hot(df, key, hot)
    parts = [_plain(cold, key, order, out, weight)]
    if hot_rows is not None:
        n_parts = max(2, math.ceil(sum(hot.values()) / max(1, rows_per_task)))
        parts.append(_distributed(hot_rows, key, order, out, weight, n_parts))
    return parts


def running_sum(df: DataFrame, key: str, order: list[Column], out: str, **kw) -> DataFrame:
    return union_all(running_sum_parts(df, key, order, out, **kw))


def newest_first(ts: str = "created_on", tiebreak: str = "activity_id") -> list[Column]:
    """Report order: newest first, NULL times last, equal times by id ascending."""
    return [F.col(ts).desc_nulls_last(), F.col(tiebreak).asc()]


def oldest_first(ts: str = "created_on", tiebreak: str = "activity_id") -> list[Column]:
    """Exact reverse of the report order over non-NULL times."""
    return [F.col(ts).asc(), F.col(tiebreak).desc()]


def assign_slots(df: DataFrame, rank: str = "rank", page_size: int = 50) -> DataFrame:
    """Page (``range``) and position on the page (``slot``) of a 1-based rank:
    rank 50 is range 1 slot 50, rank 51 is range 2 slot 1."""
    r0 = F.col(rank) - F.lit(1)
    return df.withColumn("range", (F.floor(r0 / F.lit(page_size)) + 1).cast("int")).withColumn(
        "slot", (F.pmod(r0, F.lit(page_size)) + 1).cast("int")
    )


def hot_partitions(hot: dict[str, int], rows_per_task: int, factor: int = 1) -> int:
    return max(2, math.ceil(factor * sum(hot.values()) / max(1, rows_per_task)))


def previous_values_plain(df: DataFrame, key: str, order: list[Column], cols: list[str]) -> DataFrame:
    """Add ``prev_<c>``: the value on the previous row of the key (``lag``)."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.select("*", *[F.lag(c).over(w).alias(f"prev_{c}") for c in cols])


def previous_values_hot(df: DataFrame, key: str, order: list[Column], cols: list[str], n_parts: int) -> DataFrame:
    """``previous_values_plain`` for hot keys: rows are numbered by the
    distributed ranking and matched to their predecessor by an equi-join on
    (key, rank), which is unique on both sides, so no task gets a whole key."""
    ranked = _distributed(df, key, order, "_rank", None, n_parts)
    prev = ranked.select(F.col(key), (F.col("_rank") + 1).alias("_rank"), *[F.col(c).alias(f"prev_{c}") for c in cols])
    return ranked.join(prev, [key, "_rank"], "left").drop("_rank")


def previous_values_parts(df, key, order, cols, hot=None, rows_per_task=1_000_000) -> list[DataFrame]:
    cold, hot_rows = split_hot(df, key, hot)
    parts = [previous_values_plain(cold, key, order, cols)]
    if hot_rows is not None:
        parts.append(previous_values_hot(hot_rows, key, order, cols, hot_partitions(hot, rows_per_task)))
    return parts


def trailing_count_plain(df: DataFrame, key: str, position: str, width: int, out: str) -> DataFrame:
    """Add ``out``: rows of the same key with ``position`` (a number, e.g.
    epoch microseconds) in [position - width, position], by a range frame."""
    w = Window.partitionBy(key).orderBy(F.col(position)).rangeBetween(-width, 0)
    return df.withColumn(out, F.count(F.lit(1)).over(w))


def trailing_count_hot(df: DataFrame, key: str, position: str, width: int, out: str, row_id: str,
                       n_parts: int) -> DataFrame:
    """``trailing_count_plain`` for hot keys.  Each row (identified by the
    unique ``row_id``) adds a probe just before ``position - width`` and one
    just after ``position``; a distributed running count of the real rows,
    read at the two probes, gives the count between them."""
    pos = F.col(position)

    def event(p, kind, weight):
        return df.select(F.col(key), p.alias("_p"), F.lit(kind).alias("_kind"), F.col(row_id).alias("_rid"),
                         F.lit(weight).alias("_w"))

    events = event(pos - F.lit(width), 0, 0).unionByName(event(pos, 1, 1)).unionByName(event(pos, 2, 0))
    summed = _distributed(events, key, [F.col("_p"), F.col("_kind"), F.col("_rid")], "_s", "_w", 3 * n_parts)
    probes = summed.where(F.col("_kind") != 1).groupBy(F.col("_rid").alias(row_id)).agg(
        (F.max(F.when(F.col("_kind") == 2, F.col("_s"))) - F.max(F.when(F.col("_kind") == 0, F.col("_s")))).alias(out)
    )
    return df.join(probes, row_id)


def trailing_count_parts(df, key, position, width, out, row_id, hot=None, rows_per_task=1_000_000) -> list[DataFrame]:
    cold, hot_rows = split_hot(df, key, hot)
    parts = [trailing_count_plain(cold, key, position, width, out)]
    if hot_rows is not None:
        parts.append(trailing_count_hot(hot_rows, key, position, width, out, row_id, hot_partitions(hot, rows_per_task)))
    return parts


def running_sum_plain(df: DataFrame, key: str, order: list[Column], out: str, weight: str | None = None) -> DataFrame:
    return _plain(df, key, order, out, weight)


def running_sum_hot(df: DataFrame, key: str, order: list[Column], out: str, weight: str | None, n_parts: int) -> DataFrame:
    return _distributed(df, key, order, out, weight, n_parts)
