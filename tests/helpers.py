"""Comparison of Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

CRM_TABLES = (
    "crm_owners",
    "crm_campaigns",
    "crm_accounts",
    "crm_contacts",
    "crm_contact_ext",
    "crm_opportunities",
    "crm_opportunity_ext",
    "crm_activities",
    "crm_activity_changes",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in CRM_TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, digits: int = 6):
    return [tuple(_norm(v, digits) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str, digits: int = 6):
    return [tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(df, con, sql: str, digits: int = 6, ignore=()):
    """Same column names and the same multiset of rows (order ignored)."""
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    assert list(df.columns) == names, (df.columns, names)
    keep = [i for i, n in enumerate(names) if n not in ignore]
    want = Counter(tuple(_norm(r[i], digits) for i in keep) for r in cur.fetchall())
    got = Counter(tuple(_norm(r[i], digits) for i in keep) for r in df.collect())
    if want != got:
        missing = list((want - got).elements())[:5]
        extra = list((got - want).elements())[:5]
        raise AssertionError(f"rows differ: {sum((want - got).values())} missing e.g. {missing}; "
                             f"{sum((got - want).values())} extra e.g. {extra}")
