"""Row filters of the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmpages.functions.columns import starts_with_any


def keep_codes(df: DataFrame, col: str, codes: tuple[int, ...]) -> DataFrame:
    """Keep rows whose code is one of ``codes`` (NULL is dropped)."""
    return df.where(F.col(col).isin(list(codes)))


def require_present(df: DataFrame, col: str) -> DataFrame:
    """Keep rows whose reference is set; a dangling reference still passes."""
    return df.where(F.col(col).isNotNull())


def exclude_prefixes(df: DataFrame, col: str, prefixes: tuple[str, ...], ignore_case: bool = True) -> DataFrame:
    """Drop rows whose text starts with any prefix; NULL text is dropped too."""
    return df.where(F.col(col).isNotNull() & ~starts_with_any(col, prefixes, ignore_case))


def select_page(df: DataFrame, key: str, value: str, page: int | None) -> DataFrame:
    """One report row, addressed by entity id and page (NULL for backfill)."""
    page_cond = F.col("range").isNull() if page is None else (F.col("range") == F.lit(page))
    return df.where((F.col(key) == F.lit(value)) & page_cond)
