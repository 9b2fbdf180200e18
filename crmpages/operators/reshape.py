"""Paged wide layout of histories, and its inverse.

Each entity's ranked history is cut into pages of ``page_size`` activities.
One row per (entity, page) carries the page's activities side by side in
numbered slots ``"{i} {Field}"``; slots past the end of the history are NULL.
Grouping by (entity, page) bounds every group by the page size, whatever the
length of the history.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Slot fields in report order, with their column types.
SLOT_FIELDS: tuple[tuple[str, str], ...] = (
    ("Created On", "timestamp"),
    ("Created By", "string"),
    ("Type", "string"),
    ("State", "string"),
    ("Subject", "string"),
    ("Description", "string"),
)
SLOT_SOURCE = ("created_on", "created_by", "type", "state", "subject", "description")


def slot_column(i: int, field: str) -> str:
    return f"{i} {field}"


def slot_columns(n_slots: int) -> list[str]:
    return [slot_column(i, f) for i in range(1, n_slots + 1) for f, _ in SLOT_FIELDS]


@dataclass(frozen=True)
class PageSpec:
    key: str
    page_size: int
    n_slots: int
    carry_first: tuple[str, ...] = ()


def page_groups(ranked: DataFrame, spec: PageSpec) -> DataFrame:
    """One row per (key, range) holding the page's activities as one array
    ``_slots`` sorted by slot, plus the ``carry_first`` columns of its slot-1
    activity.  Keeping the slots packed keeps later joins and unions narrow;
    ``expand_slots`` lays them out as columns in the final projection."""
    payload = F.struct(
        F.col("slot").alias("slot"),
        *[F.col(c).alias(c) for c in SLOT_SOURCE],
        *[F.col(c).alias(c) for c in spec.carry_first],
    )
    pages = ranked.groupBy(spec.key, "range").agg(F.sort_array(F.collect_list(payload)).alias("_slots"))
    return pages.select(
        F.col(spec.key), F.col("range"), *[F.get(F.col("_slots"), 0)[c].alias(c) for c in spec.carry_first],
        F.col("_slots"),
    )


def expand_slots(n_slots: int, slots: str = "_slots") -> list[str]:
    """SQL expressions for the slot columns ``"{i} {Field}"``, i = 1..n_slots,
    from a packed slot array; positions past the end of the array (or a NULL
    array) are NULL.  They are strings for ``selectExpr``, so the 6N columns
    cross to the JVM in one call."""
    return [
        f"get({slots}, {i - 1}).{src} AS `{slot_column(i, field)}`"
        for i in range(1, n_slots + 1)
        for (field, _), src in zip(SLOT_FIELDS, SLOT_SOURCE)
    ]


def paged_pivot(ranked: DataFrame, spec: PageSpec) -> DataFrame:
    """One row per (key, range) with slots 1..n_slots as columns.

    ``ranked`` has ``range``, ``slot`` and the six slot source columns;
    ``carry_first`` columns are taken from the page's slot-1 activity.
    """
    pages = page_groups(ranked, spec)
    return pages.selectExpr(f"`{spec.key}`", "range", *[f"`{c}`" for c in spec.carry_first],
                            *expand_slots(spec.n_slots))


def unpack_pages(pages: DataFrame, key: str, page_size: int) -> DataFrame:
    """One row per filled slot of packed pages (rows with NULL slots give nothing)."""
    exploded = pages.where(F.col("range").isNotNull()).select(key, "range", F.explode("_slots").alias("_s"))
    return exploded.select(
        F.col(key), F.col("range"), F.col("_s.slot").alias("slot"),
        ((F.col("range") - 1) * page_size + F.col("_s.slot")).cast("int").alias("rank"),
        *[F.col(f"_s.{src}").alias(src) for src in SLOT_SOURCE],
    )


def unpivot_pages(report: DataFrame, key: str, n_slots: int, page_size: int) -> DataFrame:
    """One row per filled slot of the paged rows (backfill rows give nothing)."""
    if n_slots == 0:
        slots = F.array().cast("array<struct<slot:int,created_on:timestamp_ntz,created_by:string,type:string,state:string,subject:string,description:string>>")
    else:
        slots = F.array(
            *[
                F.struct(
                    F.lit(i).alias("slot"),
                    *[F.col(slot_column(i, f)).alias(src) for (f, _), src in zip(SLOT_FIELDS, SLOT_SOURCE)],
                )
                for i in range(1, n_slots + 1)
            ]
        )
    exploded = report.where(F.col("range").isNotNull()).select(key, "range", F.explode(slots).alias("_s"))
    return exploded.where(F.col("_s.created_by").isNotNull()).select(
        F.col(key),
        F.col("range"),
        F.col("_s.slot").alias("slot"),
        ((F.col("range") - 1) * page_size + F.col("_s.slot")).cast("int").alias("rank"),
        *[F.col(f"_s.{src}").alias(src) for src in SLOT_SOURCE],
    )
