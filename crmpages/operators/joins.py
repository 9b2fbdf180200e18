"""Joins of activities to the records they regard, and lookups of names."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmpages.functions.columns import id_key
from crmpages.operators.skew import split_hot, spread_join, union_all


def lookup(df: DataFrame, dim: DataFrame, fk: str, dim_key: str, value: str, label: str) -> DataFrame:
    """Left join from an id column to a display name, ids compared ignoring case.

    Dimensions are unique on their key, so the join never adds rows.  Catalyst
    and AQE decide between a broadcast and a shuffle from the measured size.
    """
    d = dim.select(id_key(dim_key).alias("_lk"), F.col(value).alias(label))
    return df.join(d, id_key(F.col(fk)) == F.col("_lk"), "left").drop("_lk")


def lookup_roles(df: DataFrame, dim: DataFrame, dim_key: str, value: str, roles: dict[str, str]) -> DataFrame:
    """One dimension in several roles, e.g. accounts as partner and end user."""
    for fk, label in roles.items():
        df = lookup(df, dim, fk, dim_key, value, label)
    return df


def join_on_key(facts: DataFrame, dims: DataFrame, key: str, hot: dict[str, int] | None = None, *, spread_by: str,
                rows_per_task: int, how: str = "inner", distinct: Callable[..., DataFrame] | None = None) -> DataFrame:
    """Inner or left equi-join of many facts to dimension rows unique on ``key``.

    Rows of hot keys are spread over tasks by the column ``spread_by``; all other
    rows take the ordinary join.  Rows without a key, which match nothing, stay out
    of the shuffle.

    ``distinct(rows, *columns)`` removes copies of facts, which are alike in
    ``columns`` too.  Facts are shuffled by key for the join anyway, so copies are
    removed there, without a shuffle of their own.
    """
    keyed = facts.where(F.col(key).isNotNull())
    cold, hot_rows = split_hot(keyed, key, hot)
    if distinct is not None:
        cold = distinct(cold.repartition(key), key)
        hot_rows = None if hot_rows is None else distinct(hot_rows)
    parts = [cold.join(dims, key, how)]
    if hot_rows is not None:
        parts.append(spread_join(hot_rows, dims, key, hot, rows_per_task, spread_by, how))
    if how == "left":
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in dims.schema if f.name != key]
        unkeyed = facts.where(F.col(key).isNull())
        parts.append((unkeyed if distinct is None else distinct(unkeyed)).select("*", *missing))
    return union_all(parts)


def without_match(entities: DataFrame, used: DataFrame, key: str) -> DataFrame:
    """Entities whose key does not occur in ``used`` (an anti join).

    Both key columns are non-NULL by construction, so this equals ``NOT IN``.
    """
    return entities.join(used.select(key).distinct(), key, "left_anti")
