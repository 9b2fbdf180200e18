"""The history of activities: every known version with the time in which it was valid.

The table stays between runs.  A run adds the versions it has not seen and
lays out the time spans of their activities anew, so a version that arrives late
closes the right span, and a run without news writes nothing.  Deletes are kept
as rows that end the version before them, and are left out when the history is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmpages.config import DEFAULT_SETTINGS, ReportSettings
from crmpages.functions.columns import id_key
from crmpages.operators.ordering import previous_values_parts
from crmpages.operators.skew import find_hot_keys, union_all
from crmpages.plans.changes import IMAGE_COLUMNS
from crmpages.session import ensure_checkpoint_dir
from crmpages.sinks.keyed import KeyedTable
from crmpages.sources.readers import CrmSources

VERSION = ("activity_id", "version_number")


def known_versions(src: CrmSources) -> DataFrame:
    """One row for each version in the activity table or the change feed; the
    activity table counts where both have it."""
    image = [F.col(c) for c in IMAGE_COLUMNS]
    current = src.activities.select(*VERSION, F.struct(F.lit(0).alias("source"), F.lit(False).alias("is_delete"),
                                                       F.col("modified_on").alias("valid_from"), *image).alias("row"))
    deleted = F.lower("change_type") == "delete"
    changes = src.activity_changes.select(*VERSION, F.struct(F.lit(1).alias("source"), deleted.alias("is_delete"),
                                                             F.col("changed_on").alias("valid_from"), *image).alias("row"))
    one = current.unionByName(changes).groupBy(*VERSION).agg(F.min_by("row", "row.source").alias("row"))
    return one.select(*VERSION, "row.is_delete", "row.valid_from", *[f"row.{c}" for c in IMAGE_COLUMNS])


def with_spans(versions: DataFrame, settings: ReportSettings) -> DataFrame:
    """``valid_to``, the time of the next higher version, and ``is_current`` if there is none."""
    hot = find_hot_keys(versions, "activity_id", settings.hot_key_rows)
    parts = previous_values_parts(versions, "activity_id", [F.desc("version_number")], ["valid_from", "version_number"],
                                  hot, settings.rows_per_task)
    return union_all(parts).select(*versions.columns, F.col("prev_valid_from").alias("valid_to"),
                                   F.col("prev_version_number").isNull().alias("is_current"))


def update_history(src: CrmSources, table: KeyedTable, settings: ReportSettings = DEFAULT_SETTINGS) -> int:
    """Adds the versions that the table lacks; returns how many there were."""
    ensure_checkpoint_dir(src.spark)
    versions = known_versions(src)
    if not table.runs():
        table.replace(with_spans(versions.checkpoint(), settings))
        return table.read().count()
    stored = table.read()
    new = versions.join(stored.select(*VERSION), list(VERSION), "left_anti").checkpoint()
    count = new.count()
    if count:
        earlier = stored.join(new.select("activity_id").distinct(), "activity_id", "left_semi").select(*new.columns)
        table.replace(with_spans(new.unionByName(earlier).checkpoint(), settings))
    return count


def activity_version_history(src: CrmSources, path: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """All versions but deletes, after bringing the table at ``path`` up to date."""
    table = KeyedTable(src.spark, path, "activity_id")
    update_history(src, table, settings)
    return table.read().where("not is_delete").select(
        *VERSION, "valid_from", "valid_to", "is_current", id_key("regarding_id").alias("regarding_id"), *IMAGE_COLUMNS[1:]
    )


ACTIVITY_VERSION_HISTORY_SQL = f"""
WITH a AS (SELECT DISTINCT * FROM crm_activities),
v AS (
  SELECT activity_id, version_number, modified_on AS valid_from, false AS is_delete, {", ".join(IMAGE_COLUMNS)} FROM a
  UNION ALL
  SELECT activity_id, version_number, changed_on, lower(change_type) = 'delete', {", ".join(IMAGE_COLUMNS)}
  FROM (SELECT DISTINCT * FROM crm_activity_changes) c
  WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.activity_id = c.activity_id AND a.version_number = c.version_number)
),
s AS (SELECT *, lead(valid_from) OVER w AS valid_to, lead(version_number) OVER w IS NULL AS is_current
      FROM v WINDOW w AS (PARTITION BY activity_id ORDER BY version_number))
SELECT activity_id, version_number, valid_from, valid_to, is_current, upper(regarding_id) AS regarding_id,
       {", ".join(IMAGE_COLUMNS[1:])}
FROM s WHERE NOT is_delete
"""
