"""Sales analytics over the two feeds: mixes, rollups, gaps, episodes,
transitions, trailing counts, touches and workloads.

Per-entity sequences (gaps, episodes, transitions, trailing counts) use the
ordering operators, which route hot entities through distributed paths;
everything else is an aggregation combined map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crmpages.config import ACTIVITY_TYPE_LABELS, DEFAULT_SETTINGS, ReportSettings
from crmpages.functions.columns import (
    wall_time,
    blank_if_null,
    decode_or_code,
    epoch_micros,
    id_key,
    month_start,
    seconds_between,
    whole_days_between,
)
from crmpages.operators.ordering import (
    hot_partitions,
    oldest_first,
    previous_values_hot,
    previous_values_plain,
    running_sum_hot,
    running_sum_plain,
    trailing_count_hot,
    trailing_count_plain,
)
from crmpages.operators.skew import union_all
from crmpages.plans.feeds import (
    KEY,
    contact_feed_internal,
    opportunity_entities,
    opportunity_feed_internal,
    opportunity_feed_columns,
    qualifying_activities,
)
from crmpages.plans.sql_common import OPPORTUNITY_FEED_SELECT, with_feeds
from crmpages.sources.readers import CrmSources

AS_OF = dt.datetime(2015, 1, 1)
THIRTY_DAYS_MICROS = 30 * 86_400 * 1_000_000


def _both_feeds(src: CrmSources, settings: ReportSettings) -> DataFrame:
    cols = [KEY, "activity_id", "created_on", "type", "author"]
    c = contact_feed_internal(src, settings).df.select(*cols, F.lit("contact").alias("entity_kind"))
    o = opportunity_feed_internal(src, settings).df.select(*cols, F.lit("opportunity").alias("entity_kind"))
    return c.unionByName(o)


BOTH_FEEDS_CTE = """
, both_feeds AS (SELECT 'contact' AS kind, k, activity_id, created_on, type, author FROM cfeed
                 UNION ALL SELECT 'opportunity', k, activity_id, created_on, type, author FROM ofeed)
"""

# ---------------------------------------------------------------- mixes


def activity_type_monthly_mix(src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Share of each type among a month's qualifying activities."""
    counts = (
        _both_feeds(src, settings)
        .where(F.col("created_on").isNotNull())
        .groupBy(month_start("created_on").alias("month"), F.col("type").alias("Type"))
        .agg(F.count(F.lit(1)).alias("activities"))
    )
    total = F.sum("activities").over(Window.partitionBy("month"))
    return counts.withColumn("share", F.col("activities").cast("double") / total)


ACTIVITY_TYPE_MONTHLY_MIX_SQL = with_feeds(BOTH_FEEDS_CTE + """
, c AS (SELECT CAST(date_trunc('month', created_on) AS DATE) AS month, type AS "Type", count(*) AS activities
        FROM both_feeds WHERE created_on IS NOT NULL GROUP BY ALL)
SELECT month, "Type", activities, activities / sum(activities) OVER (PARTITION BY month) AS share FROM c
""")


def top_authors_monthly(src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS, top: int = 5) -> DataFrame:
    """The busiest authors of each month; the window runs over the small
    (month, author) count table, never over activities."""
    counts = (
        _both_feeds(src, settings)
        .where(F.col("created_on").isNotNull())
        .groupBy(month_start("created_on").alias("month"), F.col("author").alias("created_by"))
        .agg(F.count(F.lit(1)).alias("activities"))
    )
    w = Window.partitionBy("month").orderBy(F.col("activities").desc(), F.col("created_by").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("month", "rank", "created_by", "activities")
    )


TOP_AUTHORS_MONTHLY_SQL = with_feeds(BOTH_FEEDS_CTE + """
, c AS (SELECT CAST(date_trunc('month', created_on) AS DATE) AS month, author AS created_by, count(*) AS activities
        FROM both_feeds WHERE created_on IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY activities DESC, created_by COLLATE "C") AS rn FROM c)
SELECT month, CAST(rn AS INTEGER) AS rank, created_by, activities FROM r WHERE rn <= 5
""")

# ---------------------------------------------------------------- opportunities


def _eligible_opps(src: CrmSources) -> DataFrame:
    return opportunity_entities(src)


def _opp_activity_counts(src: CrmSources, settings: ReportSettings) -> DataFrame:
    feed = opportunity_feed_internal(src, settings).df
    return feed.groupBy(KEY).agg(F.count(F.lit(1)).alias("n"), F.max("created_on").alias("last_on"))


def stale_open_opportunities(src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS,
                             as_of: dt.datetime = AS_OF, idle_days: int = 90) -> DataFrame:
    """Open opportunities with no qualifying activity in the last ``idle_days``."""
    opps = _eligible_opps(src).where(F.col("opp_state_code") == 0)
    j = opps.join(_opp_activity_counts(src, settings), KEY, "left")
    as_of_col = wall_time(as_of)
    cutoff = wall_time(as_of - dt.timedelta(days=idle_days))
    return j.where(F.col("last_on").isNull() | (F.col("last_on") < cutoff)).select(
        F.col(KEY).alias("opportunity_id"),
        "name",
        blank_if_null("owner_name").alias("owner"),
        F.col("last_on").alias("last_activity_on"),
        whole_days_between("last_on", as_of_col).alias("days_idle"),
    )


STALE_OPEN_OPPORTUNITIES_SQL = with_feeds("""
, l AS (SELECT k, max(created_on) AS last_on FROM ofeed GROUP BY k)
SELECT e.k AS opportunity_id, e.name, coalesce(e.owner_name, '') AS owner, l.last_on AS last_activity_on,
       CAST(floor(date_diff('microsecond', l.last_on, TIMESTAMP '2015-01-01') / 86400000000.0) AS INTEGER) AS days_idle
FROM opp_ent e LEFT JOIN l ON l.k = e.k
WHERE e.opp_state_code = 0 AND (l.last_on IS NULL OR l.last_on < TIMESTAMP '2015-01-01' - INTERVAL 90 DAY)
""")

VOLUME_BUCKETS = ((0, 0, "0"), (1, 4, "1-4"), (5, 19, "5-19"), (20, 49, "20-49"), (50, None, "50+"))


def _bucket(n):
    expr = None
    for lo, hi, label in VOLUME_BUCKETS:
        cond = (n >= lo) if hi is None else ((n >= lo) & (n <= hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def win_rate_by_activity_volume(src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Won, lost and win rate of closed opportunities by activity volume."""
    closed = _eligible_opps(src).where(F.col("opp_state_code").isin(1, 2))
    j = closed.join(_opp_activity_counts(src, settings), KEY, "left")
    g = j.groupBy(_bucket(F.coalesce(F.col("n"), F.lit(0))).alias("bucket")).agg(
        F.count(F.when(F.col("opp_state_code") == 1, F.lit(1))).alias("won"),
        F.count(F.when(F.col("opp_state_code") == 2, F.lit(1))).alias("lost"),
    )
    return g.withColumn("win_rate", F.col("won").cast("double") / (F.col("won") + F.col("lost")))


WIN_RATE_BY_ACTIVITY_VOLUME_SQL = with_feeds("""
, n AS (SELECT k, count(*) AS n FROM ofeed GROUP BY k),
c AS (SELECT e.opp_state_code AS s, coalesce(n.n, 0) AS n FROM opp_ent e LEFT JOIN n ON n.k = e.k
      WHERE e.opp_state_code IN (1, 2)),
b AS (SELECT s, CASE WHEN n = 0 THEN '0' WHEN n <= 4 THEN '1-4' WHEN n <= 19 THEN '5-19' WHEN n <= 49 THEN '20-49'
                     ELSE '50+' END AS bucket FROM c)
SELECT bucket, count(*) FILTER (WHERE s = 1) AS won, count(*) FILTER (WHERE s = 2) AS lost,
       count(*) FILTER (WHERE s = 1) / count(*) AS win_rate FROM b GROUP BY bucket
""")


def won_lost_activity_profile(src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Average qualifying activities of each type per won and per lost deal."""
    closed = _eligible_opps(src).where(F.col("opp_state_code").isin(1, 2)).select(
        KEY, decode_or_code("opp_state_code", settings.status_labels).alias("Status")
    )
    per_status = closed.groupBy("Status").agg(F.count(F.lit(1)).alias("opportunities"))
    labels = F.array(*[F.lit(v) for v in settings.type_labels.values()])
    grid = per_status.select("Status", "opportunities", F.explode(labels).alias("Type"))
    feed = opportunity_feed_internal(src, settings).df.where(F.col("opp_state_code").isin(1, 2))
    typed = feed.groupBy(
        decode_or_code("opp_state_code", settings.status_labels).alias("Status"), F.col("type").alias("Type")
    ).agg(F.count(F.lit(1)).alias("n"))
    return grid.join(typed, ["Status", "Type"], "left").select(
        "Status", "Type", "opportunities",
        (F.coalesce(F.col("n"), F.lit(0)).cast("double") / F.col("opportunities")).alias("avg_activities"),
    )


WON_LOST_ACTIVITY_PROFILE_SQL = with_feeds(
    """
, cl AS (SELECT k, status FROM opp_ent WHERE opp_state_code IN (1, 2)),
ps AS (SELECT status, count(*) AS opportunities FROM cl GROUP BY status),
t(type) AS (VALUES """ + ", ".join(f"('{v}')" for v in ACTIVITY_TYPE_LABELS.values()) + """),
n AS (SELECT cl.status, f.type, count(*) AS n FROM ofeed f JOIN cl ON cl.k = f.k GROUP BY ALL)
SELECT ps.status AS "Status", t.type AS "Type", ps.opportunities,
       coalesce(n.n, 0) / ps.opportunities AS avg_activities
FROM ps CROSS JOIN t LEFT JOIN n ON n.status = ps.status AND n.type = t.type
""")


def opportunity_first_last_touch(src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """First and latest qualifying touch of each opportunity, as aggregates:
    the first is the oldest (ties by the largest id), the latest the newest
    (ties by the smallest id, the report's rank 1)."""
    feed = opportunity_feed_internal(src, settings).df.where(F.col("created_on").isNotNull())
    touch = F.struct("created_on", "type", "author")
    order = F.struct((-epoch_micros("created_on")).alias("t"), F.col("activity_id"))
    g = feed.groupBy(KEY).agg(F.max_by(touch, order).alias("_first"), F.min_by(touch, order).alias("_last"))
    return g.select(
        F.col(KEY).alias("opportunity_id"),
        F.col("_first.created_on").alias("first_on"),
        F.col("_first.type").alias("first_type"),
        F.col("_first.author").alias("first_by"),
        F.col("_last.created_on").alias("last_on"),
        F.col("_last.type").alias("last_type"),
        F.col("_last.author").alias("last_by"),
        (seconds_between("_first.created_on", "_last.created_on") / F.lit(86_400.0)).alias("span_days"),
    )


OPPORTUNITY_FIRST_LAST_TOUCH_SQL = with_feeds("""
, f AS (SELECT * FROM ofeed WHERE created_on IS NOT NULL),
fi AS (SELECT k, created_on, type, author, row_number() OVER (PARTITION BY k ORDER BY created_on, activity_id DESC) AS rn FROM f),
la AS (SELECT k, created_on, type, author, row_number() OVER (PARTITION BY k ORDER BY created_on DESC, activity_id) AS rn FROM f)
SELECT fi.k AS opportunity_id, fi.created_on AS first_on, fi.type AS first_type, fi.author AS first_by,
       la.created_on AS last_on, la.type AS last_type, la.author AS last_by,
       date_diff('microsecond', fi.created_on, la.created_on) / 86400000000.0 AS span_days
FROM fi JOIN la ON la.k = fi.k AND la.rn = 1 WHERE fi.rn = 1
""")


def owner_cross_touches(src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Activities by authors on opportunities owned by someone else."""
    feed = opportunity_feed_internal(src, settings).named.select(
        KEY, blank_if_null("owner_name").alias("owner"), F.col("author").alias("created_by")
    )
    return (
        feed.where(F.col("owner") != F.col("created_by"))
        .groupBy("owner", "created_by")
        .agg(F.count(F.lit(1)).alias("activities"), F.count_distinct(KEY).alias("opportunities"))
    )


OWNER_CROSS_TOUCHES_SQL = with_feeds("""
SELECT coalesce(owner_name, '') AS owner, author AS created_by, count(*) AS activities,
       count(DISTINCT k) AS opportunities
FROM ofeed WHERE coalesce(owner_name, '') <> author GROUP BY ALL
""")


def inside_sales_workload(src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Eligible opportunities, open ones and activities per inside-sales supporter."""
    opps = src.opportunities.where(F.col("campaign_id").isNotNull()).select(
        id_key("opportunity_id").alias(KEY), F.col("state_code")
    )
    ext = src.opportunity_ext.where(F.col("inside_sales_id").isNotNull()).select(
        id_key("opportunity_id").alias(KEY), id_key("inside_sales_id").alias("inside_sales_id")
    )
    e = opps.join(ext, KEY).join(_opp_activity_counts(src, settings), KEY, "left")
    g = e.groupBy("inside_sales_id").agg(
        F.count(F.lit(1)).alias("opportunities"),
        F.count(F.when(F.col("state_code") == 0, F.lit(1))).alias("open_opportunities"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("activities"),
    )
    owners = src.owners.select(id_key("owner_id").alias("inside_sales_id"), F.col("name").alias("supporter"))
    return g.join(owners, "inside_sales_id", "left").select(
        "inside_sales_id", "supporter", "opportunities", "open_opportunities", "activities"
    )


INSIDE_SALES_WORKLOAD_SQL = with_feeds("""
, n AS (SELECT k, count(*) AS n FROM ofeed GROUP BY k),
e AS (SELECT upper(x.inside_sales_id) AS isid, o.state_code, coalesce(n.n, 0) AS n
      FROM crm_opportunities o JOIN crm_opportunity_ext x ON upper(x.opportunity_id) = upper(o.opportunity_id)
      LEFT JOIN n ON n.k = upper(o.opportunity_id)
      WHERE o.campaign_id IS NOT NULL AND x.inside_sales_id IS NOT NULL),
g AS (SELECT isid, count(*) AS opportunities, count(*) FILTER (WHERE state_code = 0) AS open_opportunities,
             CAST(sum(n) AS BIGINT) AS activities FROM e GROUP BY isid)
SELECT g.isid AS inside_sales_id, w.name AS supporter, opportunities, open_opportunities, activities
FROM g LEFT JOIN crm_owners w ON upper(w.owner_id) = g.isid
""")


def primary_contact_engagement(src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Activity on each eligible deal against activity on its primary contact
    (any qualifying activity of the contact, eligible or not)."""
    opps = src.opportunities.where(F.col("campaign_id").isNotNull()).select(id_key("opportunity_id").alias(KEY))
    ext = src.opportunity_ext.where(F.col("primary_contact_id").isNotNull()).select(
        id_key("opportunity_id").alias(KEY), id_key("primary_contact_id").alias("primary_contact_id")
    )
    contacts = src.contacts.select(id_key("contact_id").alias("primary_contact_id"))
    e = opps.join(ext, KEY).join(contacts, "primary_contact_id")
    opp_n = _opp_activity_counts(src, settings).select(KEY, F.col("n").alias("opportunity_activities"))
    contact_n = (
        qualifying_activities(src, settings)
        .groupBy(F.col(KEY).alias("primary_contact_id"))
        .agg(F.count_distinct("activity_id").alias("contact_activities"))
    )
    j = e.join(opp_n, KEY, "left").join(contact_n, "primary_contact_id", "left")
    return j.select(
        F.col(KEY).alias("opportunity_id"),
        "primary_contact_id",
        F.coalesce("opportunity_activities", F.lit(0)).alias("opportunity_activities"),
        F.coalesce("contact_activities", F.lit(0)).alias("contact_activities"),
    )


PRIMARY_CONTACT_ENGAGEMENT_SQL = with_feeds("""
, e AS (SELECT upper(o.opportunity_id) AS k, upper(x.primary_contact_id) AS pc
        FROM crm_opportunities o JOIN crm_opportunity_ext x ON upper(x.opportunity_id) = upper(o.opportunity_id)
        JOIN crm_contacts c ON upper(c.contact_id) = upper(x.primary_contact_id)
        WHERE o.campaign_id IS NOT NULL),
n AS (SELECT k, count(*) AS n FROM ofeed GROUP BY k),
cn AS (SELECT k, count(DISTINCT activity_id) AS n FROM qact GROUP BY k)
SELECT e.k AS opportunity_id, e.pc AS primary_contact_id, coalesce(n.n, 0) AS opportunity_activities,
       coalesce(cn.n, 0) AS contact_activities
FROM e LEFT JOIN n ON n.k = e.k LEFT JOIN cn ON cn.k = e.pc
""")

# ---------------------------------------------------------------- rollups


def campaign_activity_rollup(src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Eligible, active and activity counts of contacts and opportunities per
    lead-source campaign (dangling campaign ids included)."""
    c_feed = contact_feed_internal(src, settings)
    o_feed = opportunity_feed_internal(src, settings)
    c_n = c_feed.df.groupBy(KEY).agg(F.count(F.lit(1)).alias("n"))
    o_n = o_feed.df.groupBy(KEY).agg(F.count(F.lit(1)).alias("n"))
    contacts = src.contact_ext.where(F.col("lead_source_id").isNotNull()).select(
        id_key("contact_id").alias(KEY), id_key("lead_source_id").alias("campaign_id")
    ).join(src.contacts.select(id_key("contact_id").alias(KEY)), KEY)
    opps = (
        src.opportunities.where(F.col("campaign_id").isNotNull())
        .select(id_key("opportunity_id").alias(KEY), id_key("campaign_id").alias("campaign_id"))
        .join(src.opportunity_ext.select(id_key("opportunity_id").alias(KEY)), KEY)
    )

    def per_campaign(ents, counts, prefix):
        return ents.join(counts, KEY, "left").groupBy("campaign_id").agg(
            F.count(F.lit(1)).alias(f"eligible_{prefix}s"),
            F.count("n").alias(f"active_{prefix}s"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias(f"{prefix}_activities"),
        )

    j = per_campaign(contacts, c_n, "contact").join(per_campaign(opps, o_n, "opportunit"), "campaign_id", "full_outer")
    j = j.withColumnRenamed("eligible_opportunits", "eligible_opportunities").withColumnRenamed(
        "active_opportunits", "active_opportunities").withColumnRenamed("opportunit_activities", "opportunity_activities")
    names = src.campaigns.select(id_key("campaign_id").alias("campaign_id"), F.col("name").alias("campaign_name"))
    zero = F.lit(0).cast("long")
    return j.join(names, "campaign_id", "left").select(
        "campaign_id",
        "campaign_name",
        *[F.coalesce(c, zero).alias(c) for c in ("eligible_contacts", "active_contacts", "contact_activities",
                                                 "eligible_opportunities", "active_opportunities",
                                                 "opportunity_activities")],
    )


CAMPAIGN_ACTIVITY_ROLLUP_SQL = with_feeds("""
, cn AS (SELECT k, count(*) AS n FROM cfeed GROUP BY k),
onn AS (SELECT k, count(*) AS n FROM ofeed GROUP BY k),
c AS (SELECT upper(x.lead_source_id) AS cid, count(*) AS ec, count(cn.n) AS ac, coalesce(sum(cn.n), 0) AS ca
      FROM crm_contact_ext x JOIN crm_contacts ct ON upper(ct.contact_id) = upper(x.contact_id)
      LEFT JOIN cn ON cn.k = upper(x.contact_id) WHERE x.lead_source_id IS NOT NULL GROUP BY 1),
o AS (SELECT upper(o.campaign_id) AS cid, count(*) AS eo, count(onn.n) AS ao, coalesce(sum(onn.n), 0) AS oa
      FROM crm_opportunities o JOIN crm_opportunity_ext x ON upper(x.opportunity_id) = upper(o.opportunity_id)
      LEFT JOIN onn ON onn.k = upper(o.opportunity_id) WHERE o.campaign_id IS NOT NULL GROUP BY 1),
ids AS (SELECT cid FROM c UNION SELECT cid FROM o)
SELECT ids.cid AS campaign_id, g.name AS campaign_name,
       CAST(coalesce(c.ec, 0) AS BIGINT) AS eligible_contacts, CAST(coalesce(c.ac, 0) AS BIGINT) AS active_contacts,
       CAST(coalesce(c.ca, 0) AS BIGINT) AS contact_activities,
       CAST(coalesce(o.eo, 0) AS BIGINT) AS eligible_opportunities,
       CAST(coalesce(o.ao, 0) AS BIGINT) AS active_opportunities,
       CAST(coalesce(o.oa, 0) AS BIGINT) AS opportunity_activities
FROM ids LEFT JOIN c ON c.cid = ids.cid LEFT JOIN o ON o.cid = ids.cid
LEFT JOIN crm_campaigns g ON upper(g.campaign_id) = ids.cid
""")


def account_activity_rollup(src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Contacts, eligible and active contacts and their activities per account."""
    c_n = contact_feed_internal(src, settings).df.groupBy(KEY).agg(F.count(F.lit(1)).alias("n"))
    eligible = src.contact_ext.where(F.col("lead_source_id").isNotNull()).select(
        id_key("contact_id").alias(KEY), F.lit(1).alias("eligible")
    )
    contacts = src.contacts.where(F.col("account_id").isNotNull()).select(
        id_key("contact_id").alias(KEY), id_key("account_id").alias("account_id")
    )
    j = contacts.join(eligible, KEY, "left").join(c_n, KEY, "left")
    g = j.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count("eligible").alias("eligible_contacts"),
        F.count("n").alias("active_contacts"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("activities"),
    )
    names = src.accounts.select(id_key("account_id").alias("account_id"), F.col("name").alias("account_name"))
    return g.join(names, "account_id", "left").select(
        "account_id", "account_name", "contacts", "eligible_contacts", "active_contacts", "activities"
    )


ACCOUNT_ACTIVITY_ROLLUP_SQL = with_feeds("""
, cn AS (SELECT k, count(*) AS n FROM cfeed GROUP BY k),
el AS (SELECT DISTINCT upper(contact_id) AS k FROM crm_contact_ext WHERE lead_source_id IS NOT NULL),
j AS (SELECT upper(c.account_id) AS aid, el.k AS e, cn.n FROM crm_contacts c
      LEFT JOIN el ON el.k = upper(c.contact_id) LEFT JOIN cn ON cn.k = upper(c.contact_id)
      WHERE c.account_id IS NOT NULL),
g AS (SELECT aid, count(*) AS contacts, count(e) AS eligible_contacts, count(n) AS active_contacts,
             CAST(coalesce(sum(n), 0) AS BIGINT) AS activities FROM j GROUP BY aid)
SELECT g.aid AS account_id, a.name AS account_name, contacts, eligible_contacts, active_contacts, activities
FROM g LEFT JOIN crm_accounts a ON upper(a.account_id) = g.aid
""")

# ---------------------------------------------------------------- sequences


def _timed_contact_parts(src: CrmSources, settings: ReportSettings, cols: list[str]):
    feed = contact_feed_internal(src, settings)
    parts = [p.where(F.col("created_on").isNotNull()).select(KEY, "activity_id", "created_on", *cols)
             for p in feed.parts]
    return feed, parts


def _prev_parts(feed, parts, cols, settings):
    """Previous values per contact in ascending time: part 0 holds cold
    contacts, part 1 (when present) the hot ones."""
    order = oldest_first("created_on", "activity_id")
    out = [previous_values_plain(parts[0], KEY, order, cols)]
    if len(parts) > 1:
        out.append(previous_values_hot(parts[1], KEY, order, cols, hot_partitions(feed.hot, settings.rows_per_task)))
    return out


def contact_activity_gaps(src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Seconds since the contact's previous qualifying activity."""
    feed, parts = _timed_contact_parts(src, settings, [])
    prev = union_all(_prev_parts(feed, parts, ["created_on"], settings))
    return prev.select(
        "activity_id",
        F.col(KEY).alias("contact_id"),
        "created_on",
        seconds_between("prev_created_on", "created_on").alias("gap_seconds"),
    )


CONTACT_ACTIVITY_GAPS_SQL = with_feeds("""
SELECT activity_id, k AS contact_id, created_on,
       date_diff('microsecond', lag(created_on) OVER (PARTITION BY k ORDER BY created_on, activity_id DESC),
                 created_on) / 1000000.0 AS gap_seconds
FROM cfeed WHERE created_on IS NOT NULL
""")


def activity_type_transitions(src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """How often one activity type follows another in contact histories."""
    feed, parts = _timed_contact_parts(src, settings, ["type"])
    prev = union_all(_prev_parts(feed, parts, ["type"], settings))
    return (
        prev.where(F.col("prev_type").isNotNull())
        .groupBy(F.col("prev_type").alias("from_type"), F.col("type").alias("to_type"))
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


ACTIVITY_TYPE_TRANSITIONS_SQL = with_feeds("""
, p AS (SELECT type, lag(type) OVER (PARTITION BY k ORDER BY created_on, activity_id DESC) AS prev
        FROM cfeed WHERE created_on IS NOT NULL)
SELECT prev AS from_type, type AS to_type, count(*) AS transitions FROM p WHERE prev IS NOT NULL GROUP BY ALL
""")


def contact_activity_sessions(src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS,
                              gap_seconds: int = 30 * 86_400) -> DataFrame:
    """Engagement episodes: a new episode starts after more than ``gap_seconds``
    of silence.  Episode numbers are a running sum of episode starts."""
    feed, parts = _timed_contact_parts(src, settings, [])
    prev = _prev_parts(feed, parts, ["created_on"], settings)
    order = oldest_first("created_on", "activity_id")
    numbered = []
    for i, p in enumerate(prev):
        flagged = p.withColumn(
            "_start",
            F.when(
                F.col("prev_created_on").isNull()
                | (seconds_between("prev_created_on", "created_on") > F.lit(float(gap_seconds))),
                F.lit(1),
            ).otherwise(F.lit(0)),
        )
        if i == 0:
            numbered.append(running_sum_plain(flagged, KEY, order, "episode", "_start"))
        else:
            numbered.append(running_sum_hot(flagged, KEY, order, "episode", "_start",
                                            hot_partitions(feed.hot, settings.rows_per_task)))
    return (
        union_all(numbered)
        .groupBy(F.col(KEY).alias("contact_id"), F.col("episode").cast("int").alias("episode"))
        .agg(F.min("created_on").alias("started_on"), F.max("created_on").alias("ended_on"),
             F.count(F.lit(1)).alias("activities"))
    )


CONTACT_ACTIVITY_SESSIONS_SQL = with_feeds("""
, p AS (SELECT k, activity_id, created_on,
               lag(created_on) OVER (PARTITION BY k ORDER BY created_on, activity_id DESC) AS prev
        FROM cfeed WHERE created_on IS NOT NULL),
f AS (SELECT *, CASE WHEN prev IS NULL OR date_diff('microsecond', prev, created_on) > 2592000000000 THEN 1 ELSE 0 END AS s
      FROM p),
e AS (SELECT *, sum(s) OVER (PARTITION BY k ORDER BY created_on, activity_id DESC
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep FROM f)
SELECT k AS contact_id, CAST(ep AS INTEGER) AS episode, min(created_on) AS started_on, max(created_on) AS ended_on,
       count(*) AS activities FROM e GROUP BY k, ep
""")


def contact_activity_rolling_30d(src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Activities of the same contact in the closed 30 days up to each one."""
    feed, parts = _timed_contact_parts(src, settings, [])
    out = []
    for i, p in enumerate(parts):
        p = p.withColumn("_us", epoch_micros("created_on"))
        if i == 0:
            out.append(trailing_count_plain(p, KEY, "_us", THIRTY_DAYS_MICROS, "recent_activities"))
        else:
            out.append(trailing_count_hot(p, KEY, "_us", THIRTY_DAYS_MICROS, "recent_activities", "activity_id",
                                          hot_partitions(feed.hot, settings.rows_per_task)))
    return union_all(out).select(
        "activity_id", F.col(KEY).alias("contact_id"), "created_on",
        F.col("recent_activities").cast("long").alias("recent_activities"),
    )


CONTACT_ACTIVITY_ROLLING_30D_SQL = with_feeds("""
, t AS (SELECT k, activity_id, created_on, epoch_us(created_on) AS us FROM cfeed WHERE created_on IS NOT NULL)
SELECT a.activity_id, a.k AS contact_id, a.created_on, count(*) AS recent_activities
FROM t a JOIN t b ON b.k = a.k AND b.us BETWEEN a.us - 2592000000000 AND a.us
GROUP BY a.activity_id, a.k, a.created_on
""")

# ---------------------------------------------------------------- export


def opportunity_feed_monthly_export(src: CrmSources, root: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The opportunity feed with year and month, published as one folder per
    (year, month) of activity - NULL dates in their own folder - with rows
    ordered by opportunity, owner and newest activity first.

    A global sort by (year, month, opportunity, owner, created_on desc) gives
    each task a contiguous range, so the files of a folder concatenate in
    order; every run publishes a new committed version of the whole export.
    """
    from crmpages.sinks.tables import publish_tables, read_published

    feed = opportunity_feed_columns(opportunity_feed_internal(src, settings).named, settings)
    feed = feed.withColumn("year", F.year("created_on")).withColumn("month", F.month("created_on"))
    ordered = feed.orderBy(
        F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last(), "opportunity", "owner",
        F.col("created_on").desc_nulls_last(),
    )
    publish_tables(src.spark, root, {"opportunity_feed_export": ordered},
                   partition_by={"opportunity_feed_export": ["year", "month"]})
    return read_published(src.spark, root, "opportunity_feed_export", feed.schema).select(*feed.columns)


OPPORTUNITY_FEED_MONTHLY_EXPORT_SQL = with_feeds(
    f"SELECT {OPPORTUNITY_FEED_SELECT}, CAST(year(created_on) AS INTEGER) AS year, "
    "CAST(month(created_on) AS INTEGER) AS month FROM ofeed"
)

# ---------------------------------------------------------------- contacts


def duplicate_contact_candidates(src: CrmSources) -> DataFrame:
    """Contacts of one account whose names agree after folding case and white space."""
    collapsed = F.regexp_replace(F.lower("full_name"), r"(?U)\s+", " ")
    name_key = F.regexp_replace(collapsed, r"^ | $", "")
    c = src.contacts.select(name_key.alias("name_key"), id_key("account_id").alias("account_id"),
                            id_key("contact_id").alias("contact_id"))
    c = c.where(F.col("name_key").isNotNull() & (F.col("name_key") != ""))
    return (
        c.groupBy("name_key", "account_id")
        .agg(F.count(F.lit(1)).alias("contacts"), F.sort_array(F.collect_list("contact_id")).alias("contact_ids"))
        .where(F.col("contacts") > 1)
    )


DUPLICATE_CONTACT_CANDIDATES_SQL = r"""
WITH c AS (SELECT regexp_replace(regexp_replace(lower(full_name), '\s+', ' ', 'g'), '^ | $', '', 'g') AS name_key,
                  upper(account_id) AS account_id, upper(contact_id) AS contact_id FROM crm_contacts)
SELECT name_key, account_id, count(*) AS contacts, list_sort(list(contact_id)) AS contact_ids
FROM c WHERE name_key IS NOT NULL AND name_key <> '' GROUP BY name_key, account_id HAVING count(*) > 1
"""
