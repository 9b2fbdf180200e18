"""Scalar column helpers: defaults, clipping, code decoding, ids and times."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_if_null(c: Column | str) -> Column:
    """NULL becomes the empty string."""
    return F.coalesce(_col(c), F.lit(""))


def clip(c: Column | str, n: int) -> Column:
    """First ``n`` characters (code points); NULL stays NULL."""
    return F.substring(_col(c), 1, n)


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and newlines stay."""
    return F.trim(_col(c), F.lit(" "))


def text_length(c: Column | str) -> Column:
    """Length in code points, ignoring trailing spaces."""
    return F.length(F.rtrim(_col(c), F.lit(" ")))


def decode_label(c: Column | str, mapping: Mapping[int, str], default: str) -> Column:
    """Code to label, with a constant label for other codes and NULL."""
    c = _col(c)
    expr = None
    for code, label in mapping.items():
        expr = F.when(c == code, F.lit(label)) if expr is None else expr.when(c == code, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def decode_or_code(c: Column | str, mapping: Mapping[int, str]) -> Column:
    """Code to label; other codes show as decimal text and NULL stays NULL."""
    c = _col(c)
    expr = None
    for code, label in mapping.items():
        expr = F.when(c == code, F.lit(label)) if expr is None else expr.when(c == code, F.lit(label))
    return c.cast("string") if expr is None else expr.otherwise(c.cast("string"))


def id_key(c: Column | str) -> Column:
    """A GUID is one value whatever its letter case: compare and show it upper-cased."""
    return F.upper(_col(c))


def starts_with_any(c: Column | str, prefixes: tuple[str, ...], ignore_case: bool = True) -> Column:
    """True when the text starts with one of the prefixes; NULL when the text is NULL."""
    c = _col(c)
    if not prefixes:
        return F.lit(False) & c.isNotNull()
    subject = F.lower(c) if ignore_case else c
    expr = None
    for p in prefixes:
        term = subject.startswith(p.lower() if ignore_case else p)
        expr = term if expr is None else (expr | term)
    return expr


def alias_names(c: Column | str, aliases: tuple[tuple[str, str], ...], ignore_case: bool = True) -> Column:
    """Replace every occurrence of each name by its alias, e.g. a service
    account by ``System``."""
    c = _col(c)
    flag = "(?i)" if ignore_case else ""
    for old, new in aliases:
        c = F.regexp_replace(c, flag + re.escape(old), new.replace("\\", "\\\\").replace("$", "\\$"))
    return c


def to_minute(c: Column | str) -> Column:
    """Cut a wall-clock timestamp to the minute, staying ``timestamp_ntz``."""
    c = _col(c)
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.lit(0)
    )


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of a timestamp or date."""
    return F.trunc(F.to_date(_col(c)), "month")


def epoch_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp, independent of
    the session time zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(c))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end`` as a double with microsecond precision."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)).cast("double") / F.lit(1_000_000.0)


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end``, rounded down (may be negative)."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")


def wall_time(value) -> Column:
    """A ``timestamp_ntz`` literal of a naive ``datetime``, built from its text
    so that neither the process nor the session time zone shifts it."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
