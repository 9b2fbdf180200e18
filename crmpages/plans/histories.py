"""Per-entity views of the feeds: history sizes, ranks, the slot layout of the
reports, inactive entities, name collisions, tied timestamps, the latest
activity and the unpivoted report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmpages.config import DEFAULT_SETTINGS, ReportSettings
from crmpages.functions.columns import epoch_micros, text_length, whole_days_between, wall_time
from crmpages.operators.joins import without_match
from crmpages.operators.ordering import assign_slots
from crmpages.operators.reshape import SLOT_FIELDS, unpack_pages
from crmpages.operators.skew import union_all
from crmpages.plans.feeds import KEY, Feed, contact_feed_internal, opportunity_feed_internal
from crmpages.plans.reports import CONTACT_REPORT, build_report, rank_feed_parts
from crmpages.plans.sql_common import with_feeds
from crmpages.sources.readers import CrmSources

AS_OF = dt.datetime(2015, 1, 1)

# ---------------------------------------------------------------- sizes


def _sizes(feed_df: DataFrame, id_name: str, page_size: int) -> DataFrame:
    return feed_df.groupBy(KEY).agg(F.count(F.lit(1)).alias("activities")).select(
        F.col(KEY).alias(id_name),
        F.col("activities"),
        F.ceil(F.col("activities") / F.lit(page_size)).cast("int").alias("pages"),
    )


def contact_history_sizes(src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Qualifying activities and report pages per campaign-sourced contact."""
    return _sizes(contact_feed_internal(src, settings).df, "contact_id", settings.page_size)


def opportunity_history_sizes(src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Qualifying activities and report pages per campaign-sourced opportunity."""
    return _sizes(opportunity_feed_internal(src, settings).df, "opportunity_id", settings.page_size)


def _sizes_sql(feed: str, id_name: str) -> str:
    return with_feeds(
        f"SELECT k AS {id_name}, count(*) AS activities, CAST(ceil(count(*) / 50.0) AS INTEGER) AS pages "
        f"FROM {feed} GROUP BY k"
    )


CONTACT_HISTORY_SIZES_SQL = _sizes_sql("cfeed", "contact_id")
OPPORTUNITY_HISTORY_SIZES_SQL = _sizes_sql("ofeed", "opportunity_id")

# ---------------------------------------------------------------- layout


def slot_layout(feed: Feed, page_size: int) -> DataFrame:
    """Slot columns of a report derived lazily from its feed, in one
    aggregation pipeline: per-entity counts and text widths, then a global
    maximum; N = min(longest history, page size) slots of six columns.

    Subjects are measured before the feed's join, so only their lengths are shuffled."""
    rows = feed.activities.select(KEY, "activity_id", "author", "type", text_length("subject").alias("subject"))
    per_key = union_all(feed.joined(feed.eligible.select(KEY), rows)).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(text_length("author")).alias("cb"),
        F.max(text_length("type")).alias("ty"),
        F.max("subject").alias("su"),
    )
    glob = per_key.agg(
        F.least(F.coalesce(F.max("n"), F.lit(0)), F.lit(page_size)).alias("n_slots"),
        (F.max("cb") + 3).alias("cb"),
        F.max("ty").alias("ty"),
        (F.max("su") + 10).alias("su"),
    )
    widths = {"Created On": F.lit(None), "Created By": F.col("cb"), "Type": F.col("ty"), "State": F.lit(9),
              "Subject": F.col("su"), "Description": F.lit(None)}
    fields = F.array(
        *[
            F.struct(
                F.lit(j).alias("j"),
                F.lit(name).alias("field"),
                F.lit(kind).alias("data_type"),
                widths[name].cast("int").alias("width"),
            )
            for j, (name, kind) in enumerate(SLOT_FIELDS, start=1)
        ]
    )
    slots = glob.select(
        F.explode(F.when(F.col("n_slots") > 0, F.sequence(F.lit(1), F.col("n_slots"))).otherwise(F.array())).alias("i"),
        fields.alias("fields"),
    )
    return slots.select("i", F.explode("fields").alias("f")).select(
        ((F.col("i") - 1) * len(SLOT_FIELDS) + F.col("f.j")).cast("int").alias("position"),
        F.concat(F.col("i").cast("string"), F.lit(" "), F.col("f.field")).alias("column_name"),
        F.col("f.data_type").alias("data_type"),
        F.col("f.width").alias("width"),
    )


def contact_slot_layout(src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    return slot_layout(contact_feed_internal(src, settings), settings.page_size)


def opportunity_slot_layout(src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    return slot_layout(opportunity_feed_internal(src, settings), settings.page_size)


def _layout_sql(feed: str) -> str:
    return with_feeds(
        f"""
, s AS (SELECT k, count(*) AS n, max(length(rtrim(author, ' '))) AS cb, max(length(rtrim(type, ' '))) AS ty,
               max(length(rtrim(subject, ' '))) AS su FROM {feed} GROUP BY k),
p AS (SELECT least(coalesce(max(n), 0), 50) AS nslots, max(cb) + 3 AS cb, max(ty) AS ty, max(su) + 10 AS su FROM s),
f(j, fname, dtype) AS (VALUES (1, 'Created On', 'timestamp'), (2, 'Created By', 'string'), (3, 'Type', 'string'),
                              (4, 'State', 'string'), (5, 'Subject', 'string'), (6, 'Description', 'string')),
i AS (SELECT unnest(range(1, (SELECT nslots FROM p) + 1)) AS i)
SELECT CAST((i - 1) * 6 + j AS INTEGER) AS position, CAST(i AS VARCHAR) || ' ' || fname AS column_name,
       dtype AS data_type,
       CAST(CASE j WHEN 2 THEN cb WHEN 3 THEN ty WHEN 4 THEN 9 WHEN 5 THEN su END AS INTEGER) AS width
FROM i, f, p
"""
    )


CONTACT_SLOT_LAYOUT_SQL = _layout_sql("cfeed")
OPPORTUNITY_SLOT_LAYOUT_SQL = _layout_sql("ofeed")

# ---------------------------------------------------------------- rank


def contact_history_rank(src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each qualifying contact activity's rank (newest first, NULL times last,
    ties by id), report page and slot."""
    feed = contact_feed_internal(src, settings)
    parts = [p.select(KEY, "activity_id", "created_on") for p in feed.parts]
    ranked = union_all(rank_feed_parts(feed, parts, "created_on", settings))
    return assign_slots(ranked, "rank", settings.page_size).select(
        "activity_id",
        F.col(KEY).alias("contact_id"),
        "created_on",
        F.col("rank").cast("int").alias("rank"),
        "range",
        "slot",
    )


CONTACT_HISTORY_RANK_SQL = with_feeds(
    """
, r AS (SELECT activity_id, k, created_on,
               row_number() OVER (PARTITION BY k ORDER BY created_on DESC NULLS LAST, activity_id) AS rn FROM cfeed)
SELECT activity_id, k AS contact_id, created_on, CAST(rn AS INTEGER) AS rank,
       CAST((rn - 1) // 50 + 1 AS INTEGER) AS range, CAST((rn - 1) % 50 + 1 AS INTEGER) AS slot FROM r
"""
)

# ---------------------------------------------------------------- inactive


def contact_inactive_entities(src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Eligible contacts without any qualifying activity."""
    feed = contact_feed_internal(src, settings)
    return without_match(feed.eligible, feed.df, KEY).select(F.col(KEY).alias("contact_id"), "full_name")


def opportunity_inactive_entities(src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Eligible opportunities without any qualifying activity."""
    feed = opportunity_feed_internal(src, settings)
    return without_match(feed.eligible, feed.df, KEY).select(
        F.col(KEY).alias("opportunity_id"), "name", F.col("opp_state_code").alias("state_code")
    )


CONTACT_INACTIVE_ENTITIES_SQL = with_feeds(
    "SELECT k AS contact_id, full_name FROM contact_ent WHERE k NOT IN (SELECT k FROM cfeed)"
)
OPPORTUNITY_INACTIVE_ENTITIES_SQL = with_feeds(
    "SELECT k AS opportunity_id, name, opp_state_code AS state_code FROM opp_ent WHERE k NOT IN (SELECT k FROM ofeed)"
)

# ---------------------------------------------------------------- collisions


def key_collisions(feed_df: DataFrame, name_col: str) -> DataFrame:
    """Names shared by several ids, and ids shown under several names."""
    pairs = feed_df.select(F.col(KEY).alias("id"), F.col(name_col).alias("name")).where(F.col("name").isNotNull())
    by_name = pairs.groupBy("name").agg(F.count_distinct("id").alias("distinct_count")).where(
        F.col("distinct_count") > 1
    )
    by_id = pairs.groupBy("id").agg(F.count_distinct("name").alias("distinct_count")).where(F.col("distinct_count") > 1)
    return by_name.select(F.lit("name").alias("kind"), F.col("name").alias("value"), "distinct_count").unionByName(
        by_id.select(F.lit("id").alias("kind"), F.col("id").alias("value"), "distinct_count")
    )


def contact_name_collisions(src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    df = contact_feed_internal(src, settings).df.withColumn("_name", F.substring("regarding_name", 1, 300))
    return key_collisions(df, "_name")


def opportunity_name_collisions(src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    df = opportunity_feed_internal(src, settings).df.withColumn("_name", F.substring("regarding_name", 1, 300))
    return key_collisions(df, "_name")


def _collisions_sql(feed: str) -> str:
    return with_feeds(
        f"""
, p AS (SELECT k AS id, substr(regarding_name, 1, 300) AS name FROM {feed} WHERE regarding_name IS NOT NULL)
SELECT 'name' AS kind, name AS value, count(DISTINCT id) AS distinct_count FROM p GROUP BY name HAVING count(DISTINCT id) > 1
UNION ALL
SELECT 'id' AS kind, id AS value, count(DISTINCT name) AS distinct_count FROM p GROUP BY id HAVING count(DISTINCT name) > 1
"""
    )


CONTACT_NAME_COLLISIONS_SQL = _collisions_sql("cfeed")
OPPORTUNITY_NAME_COLLISIONS_SQL = _collisions_sql("ofeed")

# ---------------------------------------------------------------- ties


def _ties(feed_df: DataFrame, kind: str) -> DataFrame:
    groups = (
        feed_df.where(F.col("created_on").isNotNull())
        .groupBy(KEY, "created_on")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )
    return groups.groupBy(KEY).agg(F.count(F.lit(1)).alias("tied_times"), F.sum("n").alias("tied_activities")).select(
        F.lit(kind).alias("entity_kind"), F.col(KEY).alias("entity_id"), "tied_times", "tied_activities"
    )


def tied_timestamp_entities(src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Entities whose qualifying activities share exact timestamps, so their
    order rests on the id tie rule."""
    return _ties(contact_feed_internal(src, settings).df, "contact").unionByName(
        _ties(opportunity_feed_internal(src, settings).df, "opportunity")
    )


TIED_TIMESTAMP_ENTITIES_SQL = with_feeds(
    """
, t AS (SELECT 'contact' AS kind, k, created_on FROM cfeed WHERE created_on IS NOT NULL
        UNION ALL SELECT 'opportunity', k, created_on FROM ofeed WHERE created_on IS NOT NULL),
g AS (SELECT kind, k, created_on, count(*) AS n FROM t GROUP BY kind, k, created_on HAVING count(*) > 1)
SELECT kind AS entity_kind, k AS entity_id, count(*) AS tied_times, CAST(sum(n) AS BIGINT) AS tied_activities
FROM g GROUP BY kind, k
"""
)

# ---------------------------------------------------------------- latest


def newest_ordering() -> F.Column:
    """Ordering key whose minimum is the report's rank-1 row: non-NULL times
    first, newest first, then the smallest id."""
    return F.struct(
        F.col("created_on").isNull().alias("n"), (-epoch_micros("created_on")).alias("t"), F.col("activity_id")
    )


def _last(feed_df: DataFrame, kind: str, as_of: dt.datetime) -> DataFrame:
    agg = feed_df.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("activities"),
        F.min_by(F.struct("created_on", "type", "author"), newest_ordering()).alias("last"),
    )
    return agg.select(
        F.lit(kind).alias("entity_kind"),
        F.col(KEY).alias("entity_id"),
        "activities",
        F.col("last.created_on").alias("last_created_on"),
        F.col("last.type").alias("last_type"),
        F.col("last.author").alias("last_created_by"),
        whole_days_between(F.col("last.created_on"), wall_time(as_of)).alias("days_idle"),
    )


def entity_last_activity(src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Latest qualifying activity of each active contact and opportunity, and
    whole days from it to ``as_of``.  An aggregate, not a window, so a huge
    history is combined map-side."""
    return _last(contact_feed_internal(src, settings).df, "contact", as_of).unionByName(
        _last(opportunity_feed_internal(src, settings).df, "opportunity", as_of)
    )


ENTITY_LAST_ACTIVITY_SQL = with_feeds(
    """
, t AS (SELECT 'contact' AS kind, k, activity_id, created_on, type, author FROM cfeed
        UNION ALL SELECT 'opportunity', k, activity_id, created_on, type, author FROM ofeed),
r AS (SELECT *, row_number() OVER (PARTITION BY kind, k ORDER BY created_on DESC NULLS LAST, activity_id) AS rn,
             count(*) OVER (PARTITION BY kind, k) AS n FROM t)
SELECT kind AS entity_kind, k AS entity_id, n AS activities, created_on AS last_created_on, type AS last_type,
       author AS last_created_by,
       CAST(floor(date_diff('microsecond', created_on, TIMESTAMP '2015-01-01 00:00:00') / 86400000000.0) AS INTEGER) AS days_idle
FROM r WHERE rn = 1
"""
)

# ---------------------------------------------------------------- unpivot


def contact_report_unpivot(src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The wide contact report turned back into one row per filled slot."""
    build = build_report(CONTACT_REPORT, src, settings)
    return unpack_pages(build.compact, "contact_id", settings.page_size)


CONTACT_REPORT_UNPIVOT_SQL = with_feeds(
    r"""
, r AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY created_on DESC NULLS LAST, activity_id) AS rn FROM cfeed),
c AS (SELECT k, rn, created_on, author, type, state, subject, trim(coalesce(description, ''), ' ') AS d, type_code FROM r)
SELECT k AS contact_id, CAST((rn - 1) // 50 + 1 AS INTEGER) AS range, CAST((rn - 1) % 50 + 1 AS INTEGER) AS slot,
       CAST(rn AS INTEGER) AS rank, date_trunc('minute', created_on) AS created_on,
       regexp_replace(coalesce(author, ''), 'Service Account', 'System', 'gi') AS created_by,
       coalesce(type, '') AS type, state, substr(coalesce(subject, ''), 1, 200) AS subject,
       CASE WHEN type_code = 4202 AND length(d) > 0 THEN
         regexp_replace(regexp_replace(
           regexp_replace(regexp_replace(regexp_replace(regexp_replace(
             regexp_replace(d, '<[^>]*>', '', 'g'),
             'v\\:\*', '', 'gi'), 'o\\:\*', '', 'gi'), 'w\\:\*', '', 'gi'), '\.shape', '', 'gi'),
           '\{[^}]*\}', '', 'g'),
         '&(#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*);', '', 'g')
       ELSE d END AS description
FROM c
"""
)
