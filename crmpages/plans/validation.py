"""Load-time checks of the raw CRM tables.

Per table: row count, NULL and repeated values of the key column, repeated
rows, and references that point at no row.  Dangling references are counted
from per-value pre-aggregated counts, so a value held by a third of all rows
is one row in the anti join, not a third of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmpages.functions.columns import id_key
from crmpages.sources.readers import CrmSources
from crmpages.sources.schemas import TABLE_SCHEMAS

# (table, column, target tables) for every reference that must resolve.
REFERENCES: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("crm_contacts", "owner_id", ("crm_owners",)),
    ("crm_opportunities", "owner_id", ("crm_owners",)),
    ("crm_opportunity_ext", "inside_sales_id", ("crm_owners",)),
    ("crm_activities", "owner_id", ("crm_owners",)),
    ("crm_contacts", "account_id", ("crm_accounts",)),
    ("crm_opportunity_ext", "partner_id", ("crm_accounts",)),
    ("crm_opportunity_ext", "end_user_id", ("crm_accounts",)),
    ("crm_contact_ext", "contact_id", ("crm_contacts",)),
    ("crm_opportunity_ext", "primary_contact_id", ("crm_contacts",)),
    ("crm_contact_ext", "lead_source_id", ("crm_campaigns",)),
    ("crm_opportunities", "campaign_id", ("crm_campaigns",)),
    ("crm_opportunity_ext", "opportunity_id", ("crm_opportunities",)),
    ("crm_activities", "regarding_id", ("crm_contacts", "crm_opportunities", "crm_accounts")),
    ("crm_activity_changes", "regarding_id", ("crm_contacts", "crm_opportunities", "crm_accounts")),
)

SCHEMA = "table_name string, column_name string, check string, violations bigint"


def _row(table: str, column: str, check: str, value) -> F.Column:
    return F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    F.lit(check).alias("check"), value.cast("long").alias("violations"))


def key_checks(df: DataFrame, table: str) -> DataFrame:
    key = df.columns[0]
    stats = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(key).isNull()).alias("nulls"),
        F.count_distinct(key).alias("distinct_keys"),
    )
    # Every group of identical rows adds (copies - 1) repeated rows.
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    repeated_rows = copies.agg(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).alias("n"))
    key_rows = stats.select(F.explode(F.array(
        _row(table, key, "rows", F.col("rows")),
        _row(table, key, "null", F.col("nulls")),
        _row(table, key, "repeated", F.col("rows") - F.col("distinct_keys")),
    )).alias("r")).select("r.*")
    return key_rows.unionByName(repeated_rows.select(_row(table, "*", "repeated_rows", F.col("n")).alias("r"))
                                .select("r.*"))


def dangling_check(src: CrmSources, table: str, column: str, targets: tuple[str, ...]) -> DataFrame:
    values = (
        src.table(table).where(F.col(column).isNotNull())
        .groupBy(id_key(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    )
    ids = None
    for t in targets:
        key = TABLE_SCHEMAS[t].fieldNames()[0]
        part = src.table(t).select(id_key(key).alias("_v"))
        ids = part if ids is None else ids.unionByName(part)
    missing = values.join(ids.distinct(), "_v", "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("n")).select(
        _row(table, column, "dangling", F.col("n")).alias("r")
    ).select("r.*")


def crm_source_validation(src: CrmSources) -> DataFrame:
    """Row counts, key NULLs and repeats, repeated rows and dangling
    references of all nine tables; every table is read with its declared
    schema and a mismatch with the files fails the job."""
    checked = CrmSources(src.spark, src.base, verify=True, overrides=src.overrides)
    out = None
    for table in TABLE_SCHEMAS:
        part = key_checks(checked.table(table), table)
        out = part if out is None else out.unionByName(part)
    for table, column, targets in REFERENCES:
        out = out.unionByName(dangling_check(checked, table, column, targets))
    return out


def _key_sql(table: str) -> str:
    key = TABLE_SCHEMAS[table].fieldNames()[0]
    return f"""
SELECT '{table}' AS table_name, '{key}' AS column_name, 'rows' AS "check", count(*) AS violations FROM {table}
UNION ALL SELECT '{table}', '{key}', 'null', count(*) FILTER (WHERE {key} IS NULL) FROM {table}
UNION ALL SELECT '{table}', '{key}', 'repeated', count(*) - count(DISTINCT {key}) FROM {table}
UNION ALL SELECT '{table}', '*', 'repeated_rows', (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))"""


def _dangling_sql(table: str, column: str, targets: tuple[str, ...]) -> str:
    ids = " UNION ".join(f"SELECT upper({TABLE_SCHEMAS[t].fieldNames()[0]}) AS v FROM {t}" for t in targets)
    return f"""
UNION ALL SELECT '{table}', '{column}', 'dangling', count(*) FROM {table}
  WHERE {column} IS NOT NULL AND upper({column}) NOT IN ({ids})"""


CRM_SOURCE_VALIDATION_SQL = (
    "\nUNION ALL".join(_key_sql(t) for t in TABLE_SCHEMAS)
    + "".join(_dangling_sql(t, c, ts) for t, c, ts in REFERENCES)
)
