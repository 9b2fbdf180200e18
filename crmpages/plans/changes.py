"""The current activity table and its change feed.

The snapshot holds one row per activity.  The change feed is delivered at
least once, out of order and partly late; merging keeps, per activity, the
row with the highest version among the snapshot and the changes, so
a change applies exactly when it is the newest: replaying, repeating or
reordering change rows cannot alter the result.  A winning delete removes the
activity.  The merge is one aggregation by activity id (``max_by``), combined
map-side, so repeated change rows never pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmpages.config import DEFAULT_SETTINGS, ReportSettings
from crmpages.functions.columns import id_key
from crmpages.plans.feeds import distinct_activities
from crmpages.session import output_root
from crmpages.sinks.tables import publish_tables, read_published
from crmpages.sources.readers import CrmSources
from crmpages.sources.schemas import SNAPSHOT_COLUMNS

IMAGE_COLUMNS = ("regarding_id", "regarding_name", "owner_id", "created_on", "type_code", "state_code", "subject",
                 "description")


def clean_snapshot(activities: DataFrame) -> DataFrame:
    """One row per activity, regarding ids upper-cased; nothing else changes."""
    return distinct_activities(activities).select(
        *[id_key(c).alias(c) if c == "regarding_id" else F.col(c) for c in SNAPSHOT_COLUMNS]
    )


def change_rows(changes: DataFrame) -> DataFrame:
    """Changes as candidate snapshot rows with a delete flag.

    Repeated changes stay in: they are identical, so it makes no difference which of them wins."""
    return changes.select(
        F.col("activity_id"),
        F.col("version_number"),
        (F.lower("change_type") == F.lit("delete")).alias("_delete"),
        F.struct(
            F.col("activity_id"),
            F.col("regarding_id"),
            F.col("regarding_name"),
            F.col("owner_id"),
            F.col("created_on"),
            F.col("changed_on").alias("modified_on"),
            F.col("version_number"),
            F.col("type_code"),
            F.col("state_code"),
            F.col("subject"),
            F.col("description"),
        ).alias("_row"),
    )


def as_state(snapshot: DataFrame) -> DataFrame:
    """A snapshot as merge state: the snapshot columns plus ``is_deleted``."""
    return snapshot.select(*[F.col(c) for c in SNAPSHOT_COLUMNS], F.lit(False).alias("is_deleted"))


def merge_state(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply changes to a merge state, keeping a tombstone for every winning
    delete so that a later-arriving older change cannot bring the activity
    back.  Applying change batches one after another in any split or order
    gives the same state as applying them all at once."""
    base = state.select(
        "activity_id",
        "version_number",
        F.col("is_deleted").alias("_delete"),
        F.struct(*[F.col(c) for c in SNAPSHOT_COLUMNS]).alias("_row"),
        F.lit(0).alias("_prio"),
    )
    cands = base.unionByName(change_rows(changes).withColumn("_prio", F.lit(1)))
    best = cands.groupBy("activity_id").agg(
        F.max_by(F.struct("_delete", "_row"), F.struct("version_number", "_prio")).alias("_best")
    )
    return best.select(
        *[F.col(f"_best._row.{c}").alias(c) for c in SNAPSHOT_COLUMNS], F.col("_best._delete").alias("is_deleted")
    )


def visible(state: DataFrame) -> DataFrame:
    """Rows readers see: no tombstones, regarding ids upper-cased."""
    return state.where(~F.col("is_deleted")).select(
        *[id_key(c).alias(c) if c == "regarding_id" else F.col(c) for c in SNAPSHOT_COLUMNS]
    )


def merge_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Newest version per activity wins; deletes remove; regarding ids upper-cased."""
    return visible(merge_state(as_state(snapshot), changes))


def merged_activities(src: CrmSources) -> DataFrame:
    return merge_changes(src.activities, src.activity_changes)


def activity_snapshot_clean(src: CrmSources, root: str | None = None) -> DataFrame:
    """Write the cleaned current activity table and return the written copy."""
    root = root or output_root(src.spark)
    publish_tables(src.spark, root, {"activity_snapshot": clean_snapshot(src.activities)})
    return read_published(src.spark, root, "activity_snapshot")


def activity_change_merge(src: CrmSources, root: str | None = None) -> DataFrame:
    """Upsert the change feed into the current activity table and publish the
    merged table in place of the old one (a new committed version)."""
    root = root or output_root(src.spark)
    publish_tables(src.spark, root, {"activities_current": merged_activities(src)})
    return read_published(src.spark, root, "activities_current")


SNAPSHOT_SELECT = ", ".join(
    "upper(regarding_id) AS regarding_id" if c == "regarding_id" else c for c in SNAPSHOT_COLUMNS
)

ACTIVITY_SNAPSHOT_CLEAN_SQL = f"SELECT {SNAPSHOT_SELECT} FROM (SELECT DISTINCT * FROM crm_activities)"

ACTIVITY_CHANGE_MERGE_SQL = f"""
WITH cand AS (
  SELECT activity_id, regarding_id, regarding_name, owner_id, created_on, modified_on, version_number, type_code,
         state_code, subject, description, false AS is_delete, 0 AS prio
  FROM (SELECT DISTINCT * FROM crm_activities)
  UNION ALL
  SELECT activity_id, regarding_id, regarding_name, owner_id, created_on, changed_on, version_number, type_code,
         state_code, subject, description, lower(change_type) = 'delete', 1
  FROM (SELECT DISTINCT * FROM crm_activity_changes)
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY version_number DESC, prio DESC) AS rn FROM cand)
SELECT {SNAPSHOT_SELECT} FROM ranked WHERE rn = 1 AND NOT is_delete
"""


def change_feed_stale_rows(src: CrmSources) -> DataFrame:
    """Change rows older than the activity's newest known version."""
    changes = src.activity_changes.dropDuplicates(["activity_id", "version_number"])
    versions = (
        src.activities.select("activity_id", "version_number")
        .unionByName(changes.select("activity_id", "version_number"))
        .groupBy("activity_id")
        .agg(F.max("version_number").alias("current_version"))
    )
    return (
        changes.join(versions, "activity_id")
        .where(F.col("version_number") < F.col("current_version"))
        .select("activity_id", "version_number", F.lower("change_type").alias("change_type"), "changed_on",
                "current_version")
    )


CHANGE_FEED_STALE_ROWS_SQL = """
WITH c AS (SELECT DISTINCT activity_id, version_number, lower(change_type) AS change_type, changed_on
           FROM crm_activity_changes),
v AS (SELECT activity_id, max(version_number) AS current_version FROM
      (SELECT activity_id, version_number FROM crm_activities UNION ALL SELECT activity_id, version_number FROM c)
      GROUP BY activity_id)
SELECT c.activity_id, c.version_number, c.change_type, c.changed_on, v.current_version
FROM c JOIN v USING (activity_id) WHERE c.version_number < v.current_version
"""


def report_change_pages(src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Contact report pages the pending changes would add, remove or alter.

    Both reports are built with the full page of slots, so rows compare
    column by column; rows are matched on (contact_id, range) with range 0
    standing for the backfill row, and compared as one struct, NULLs equal.
    """
    from crmpages.plans.reports import CONTACT_REPORT, build_report

    new_src = src.with_table("crm_activities", merged_activities(src))
    # Both sides get every slot a page can hold; slots past either history
    # are NULL on both and compare equal.
    old_b = build_report(CONTACT_REPORT, src, settings, n_slots=settings.page_size)
    new_b = build_report(CONTACT_REPORT, new_src, settings, n_slots=settings.page_size)

    def keyed(df: DataFrame, tag: str) -> DataFrame:
        rest = [c for c in df.columns if c not in ("contact_id", "range")]
        return df.select(
            "contact_id",
            F.coalesce(F.col("range"), F.lit(0)).alias("_rk"),
            F.col("range").alias(f"range_{tag}"),
            F.struct(*rest).alias(f"v_{tag}"),
        )

    j = keyed(old_b.report, "old").join(keyed(new_b.report, "new"), ["contact_id", "_rk"], "full_outer")
    change = (
        F.when(F.col("v_old").isNull(), F.lit("added"))
        .when(F.col("v_new").isNull(), F.lit("removed"))
        .when(~F.col("v_old").eqNullSafe(F.col("v_new")), F.lit("changed"))
    )
    return j.select(
        "contact_id", F.coalesce("range_old", "range_new").alias("range"), change.alias("change")
    ).where(F.col("change").isNotNull())



def _change_pages_sql() -> str:
    """Both contact reports in SQL - the second over the merged activities -
    matched on (contact_id, range) and compared column by column, NULLs equal."""
    from crmpages.operators.reshape import slot_columns
    from crmpages.plans.reports import CONTACT_ACTIVITY_REPORT_SQL, CONTACT_REPORT

    source = "act AS (SELECT DISTINCT * FROM crm_activities)"
    assert source in CONTACT_ACTIVITY_REPORT_SQL
    merged = CONTACT_ACTIVITY_REPORT_SQL.replace(
        source, f"act AS (SELECT DISTINCT * FROM ({ACTIVITY_CHANGE_MERGE_SQL}) m)"
    )
    cols = [h for h in CONTACT_REPORT.header_names if h != "contact_id"] + slot_columns(50)
    same = " AND ".join(f'o."{c}" IS NOT DISTINCT FROM n."{c}"' for c in cols)
    return f"""
WITH o AS (SELECT * FROM ({CONTACT_ACTIVITY_REPORT_SQL}) x),
n AS (SELECT * FROM ({merged}) y)
SELECT coalesce(o.contact_id, n.contact_id) AS contact_id, coalesce(o.range, n.range) AS range,
       CASE WHEN o.contact_id IS NULL THEN 'added' WHEN n.contact_id IS NULL THEN 'removed' ELSE 'changed' END
         AS change
FROM o FULL OUTER JOIN n ON o.contact_id = n.contact_id AND coalesce(o.range, 0) = coalesce(n.range, 0)
WHERE o.contact_id IS NULL OR n.contact_id IS NULL OR NOT ({same})
"""


REPORT_CHANGE_PAGES_SQL = _change_pages_sql()
