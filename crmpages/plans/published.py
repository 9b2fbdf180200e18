"""The published reports, laid out for lookup by record and kept up to date in part.

A published row is one page: its headers, ``range`` and the page's activities in one
array ``slots``.  ``laid_out`` turns such pages into the wide report.

* For lookups, the contact report is a catalog table bucketed and sorted by contact
  id.  Reading one contact opens one bucket, and a join by contact id reads the
  buckets as they are, without a shuffle of the report.
* For updates, each report is a table in which a run replaces whole records.  Only
  records regarded by a changed activity are built again, and only those whose
  pages then differ are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crmpages.config import DEFAULT_SETTINGS, ReportSettings
from crmpages.functions.columns import id_key
from crmpages.operators.filters import select_page
from crmpages.operators.joins import join_on_key
from crmpages.operators.reshape import SLOT_SOURCE, expand_slots
from crmpages.operators.skew import find_hot_keys
from crmpages.plans.changes import merged_activities
from crmpages.plans.reports import CONTACT_REPORT, OPPORTUNITY_REPORT, ReportSpec, build_report
from crmpages.plans.sql_common import scrub_sql, with_feeds
from crmpages.session import ensure_checkpoint_dir
from crmpages.sinks.keyed import KeyedTable, content_name
from crmpages.sinks.writers import open_clustered, write_clustered
from crmpages.sources.readers import CrmSources

SLOT_COLUMNS = ("slot", *SLOT_SOURCE)


def report_pages(spec: ReportSpec, src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """All pages of a report, headers clipped to their widths, activities packed."""
    compact = build_report(spec, src, settings, n_slots=settings.page_size).compact
    slots = F.transform("_slots", lambda s: F.struct(*[s[c].alias(c) for c in SLOT_COLUMNS]))
    headers = [F.substring(h.name, 1, h.width).alias(h.name) if h.width else F.col(h.name) for h in spec.header]
    return compact.select(*headers, "range", slots.alias("slots"))


def laid_out(pages: DataFrame, n_slots: int) -> DataFrame:
    """The wide report: each page's activities side by side in numbered columns."""
    headers = [f"`{c}`" for c in pages.columns if c != "slots"]
    return pages.selectExpr(*headers, *expand_slots(n_slots, "slots"))


# ---------------------------------------------------------------- lookup


def published_contact_report(src: CrmSources, root: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The contact report as a table clustered by contact id.

    It is written once for each state of the source tables, and opened again after that.
    """
    spark = src.spark
    tables = [src.contacts, src.contact_ext, src.owners, src.accounts, src.campaigns]
    name = f"contact_report_{content_name(src.activities.select('activity_id', 'version_number'), *tables, settings=settings)}"
    path = f"{root.rstrip('/')}/{name}"
    found = open_clustered(spark, name, path, "contact_id", ["contact_id", "range"])
    if found is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        write_clustered(report_pages(CONTACT_REPORT, src, settings), name, "contact_id", ["contact_id", "range"], buckets, path)
        found = spark.table(name)
    return found


def contact_page(report: DataFrame, contact_id: str, page: int | None = 1) -> DataFrame:
    """One page of a contact's history; None for the row of a contact without any."""
    return select_page(report, "contact_id", contact_id.upper(), page)


def open_deal_contact_briefing(src: CrmSources, root: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """For every eligible open opportunity the newest page of its primary contact,
    one row for each activity on it; one row without values if there is no page."""
    report = published_contact_report(src, root, settings)
    deals = src.opportunities.where("campaign_id is not null and state_code = 0").select(
        id_key("opportunity_id").alias("opportunity_id"), F.col("name").alias("opportunity")
    )
    primary = src.opportunity_ext.select(
        id_key("opportunity_id").alias("opportunity_id"), id_key("primary_contact_id").alias("contact_id")
    )
    deals = deals.join(primary, "opportunity_id")
    pages = report.where("range = 1").select("contact_id", "contact", "account", "slots")
    hot = find_hot_keys(deals, "contact_id", settings.hot_key_rows)
    briefed = join_on_key(deals, pages, "contact_id", hot, spread_by="opportunity_id", rows_per_task=settings.rows_per_task,
                          how="left")
    briefed = briefed.select("opportunity_id", "opportunity", "contact_id", "contact", "account", F.explode_outer("slots").alias("s"))
    return briefed.select("opportunity_id", "opportunity", "contact_id", "contact", "account", *[f"s.{c}" for c in SLOT_COLUMNS])


def _slots_sql(feed: str, kind: str, key: str = "k") -> str:
    """Filled slots of a report in SQL, over a feed of ``with_feeds``."""
    return f"""
SELECT '{kind}' AS report, {key} AS k, CAST((rn - 1) // 50 + 1 AS INTEGER) AS range,
       CAST((rn - 1) % 50 + 1 AS INTEGER) AS slot, date_trunc('minute', created_on) AS created_on,
       regexp_replace(author, 'Service Account', 'System', 'gi') AS created_by, type, state,
       substr(coalesce(subject, ''), 1, 200) AS subject,
       CASE WHEN type_code = 4202 AND length(d) > 0 THEN {scrub_sql("d")} ELSE d END AS description,
       regarding_name
FROM (SELECT *, trim(coalesce(description, ''), ' ') AS d,
             row_number() OVER (PARTITION BY k ORDER BY created_on DESC NULLS LAST, activity_id) AS rn FROM {feed})
"""


OPEN_DEAL_CONTACT_BRIEFING_SQL = with_feeds(f"""
, s AS ({_slots_sql("cfeed", "contact")}),
page AS (SELECT s.*, f.regarding_name AS first_name, e.account_name
         FROM s JOIN s f ON f.k = s.k AND f.range = 1 AND f.slot = 1 JOIN contact_ent e ON e.k = s.k WHERE s.range = 1)
SELECT o.k AS opportunity_id, o.name AS opportunity, upper(o.primary_contact_id) AS contact_id,
       CASE WHEN p.k IS NOT NULL THEN substr(coalesce(p.first_name, ''), 1, 300) END AS contact,
       CASE WHEN p.k IS NOT NULL THEN substr(coalesce(p.account_name, ''), 1, 160) END AS account,
       p.slot, p.created_on, p.created_by, p.type, p.state, p.subject, p.description
FROM opp_ent o LEFT JOIN page p ON p.k = upper(o.primary_contact_id) WHERE o.opp_state_code = 0
""")


# ---------------------------------------------------------------- refresh


def touched_records(src: CrmSources) -> DataFrame:
    """``_key`` of every record that a changed activity regarded before or regards now."""
    before = src.activities.select("activity_id", "version_number", "regarding_id").groupBy("activity_id").agg(
        F.max("version_number").alias("version"), F.max_by("regarding_id", "version_number").alias("before")
    )
    after = src.activity_changes.groupBy("activity_id").agg(
        F.max("version_number").alias("changed"), F.max_by("regarding_id", "version_number").alias("after")
    )
    changed = after.join(before, "activity_id", "left").where("version is null or changed > version")
    keys = changed.select(F.explode(F.array("before", "after")).alias("id"))
    return keys.where("id is not null").select(id_key("id").alias("_key")).distinct()


def _only(df: DataFrame, id_column: str, keys: DataFrame) -> DataFrame:
    return df.join(keys, id_key(F.col(id_column)) == F.col("_key"), "left_semi")


def _page_marks(pages: DataFrame, key: str) -> DataFrame:
    return pages.groupBy(key).agg(F.count("*").alias("pages"), F.bit_xor(F.xxhash64(*sorted(pages.columns))).alias("mark"))


def refresh_report(spec: ReportSpec, src: CrmSources, table: KeyedTable, touched: DataFrame, activities: DataFrame,
                   settings: ReportSettings) -> DataFrame:
    """Bring one published report up to date; returns the pages of the touched records.

    ``activities`` are all activities that regard touched records after the changes.
    """
    if not table.runs():
        table.replace(report_pages(spec, src, settings))
    entities = "crm_contacts" if spec.kind == "contact" else "crm_opportunities"
    own = src.with_table("crm_activities", activities).with_table(entities, _only(src.table(entities), spec.id_column, touched))
    pages = report_pages(spec, own, settings).checkpoint()
    same = _page_marks(pages, table.key).intersect(_page_marks(table.read().select(*pages.columns), table.key))
    altered = pages.join(same, table.key, "left_anti")
    if not altered.isEmpty():
        table.replace(altered)
    return pages


def activity_reports_refresh(src: CrmSources, root: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Apply the pending activity changes to both published reports.

    Returns every filled slot of the touched records, and one row without a page for those left without activity.
    """
    ensure_checkpoint_dir(src.spark)
    touched = touched_records(src).checkpoint()
    activities = _only(merged_activities(src), "regarding_id", touched).checkpoint()
    found = []
    for spec in (CONTACT_REPORT, OPPORTUNITY_REPORT):
        table = KeyedTable(src.spark, f"{root.rstrip('/')}/{spec.kind}", spec.id_column)
        pages = refresh_report(spec, src, table, touched, activities, settings)
        slots = pages.select(F.col(spec.id_column).alias("record_id"), "range", F.explode_outer("slots").alias("s"))
        found.append(slots.select(F.lit(spec.kind).alias("report"), "record_id", "range", *[f"s.{c}" for c in SLOT_COLUMNS]))
    return found[0].unionByName(found[1])


def refreshed_report(spark: SparkSession, root: str, spec: ReportSpec) -> DataFrame:
    """All pages of a published report in their present state."""
    return KeyedTable(spark, f"{root.rstrip('/')}/{spec.kind}", spec.id_column).read()


def _refresh_sql() -> str:
    """Slots of the touched records, over the merged activities."""
    from crmpages.plans.changes import ACTIVITY_CHANGE_MERGE_SQL

    source = "act AS (SELECT DISTINCT * FROM crm_activities)"
    body = f"""
, newest AS (SELECT activity_id, max(version_number) AS version, arg_max(regarding_id, version_number) AS after
             FROM crm_activity_changes GROUP BY activity_id),
old AS (SELECT DISTINCT activity_id, version_number, regarding_id FROM crm_activities),
changed AS (SELECT old.regarding_id AS before, n.after FROM newest n LEFT JOIN old USING (activity_id)
            WHERE old.activity_id IS NULL OR n.version > old.version_number),
touched AS (SELECT upper(before) AS k FROM changed UNION SELECT upper(after) FROM changed),
c AS ({_slots_sql("cfeed", "contact")}),
o AS ({_slots_sql("(SELECT * FROM ofeed WHERE opp_state_code IS NOT NULL)", "opportunity")}),
e AS (SELECT 'contact' AS report, k FROM contact_ent
      UNION ALL SELECT 'opportunity', k FROM opp_ent WHERE opp_state_code IS NOT NULL)
SELECT e.report, e.k AS record_id, s.range, s.slot, s.created_on, s.created_by, s.type, s.state, s.subject, s.description
FROM e JOIN touched t ON t.k = e.k
LEFT JOIN (SELECT * FROM c UNION ALL SELECT * FROM o) s ON s.report = e.report AND s.k = e.k
"""
    statement = with_feeds(body)
    assert source in statement
    return statement.replace(source, f"act AS (SELECT DISTINCT * FROM ({ACTIVITY_CHANGE_MERGE_SQL}) m)")


ACTIVITY_REPORTS_REFRESH_SQL = _refresh_sql()
