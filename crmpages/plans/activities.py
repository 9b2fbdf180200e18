"""Jobs over the activity table alone: cleaning of descriptions, code
labels, author filtering, what an activity regards, and activity profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmpages.config import DEFAULT_SETTINGS, EMAIL_TYPE_CODE, UNKNOWN_LABEL, ReportSettings
from crmpages.functions.columns import alias_names, decode_label, id_key, month_start
from crmpages.functions.text import clean_description, strip_braces, strip_entities, strip_tags, strip_tokens
from crmpages.operators.joins import join_on_key
from crmpages.operators.skew import find_hot_keys
from crmpages.plans.feeds import authors, distinct_activities
from crmpages.plans.sql_common import BRACE_SQL, ENTITY_SQL, STATE_CASE, TAG_SQL, TOKENS_SQL, TYPE_CASE, scrub_sql
from crmpages.sources.readers import CrmSources

# ---------------------------------------------------------------- text


def email_body_scrub(src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Report form of every description: blank NULLs, trim spaces, and strip
    markup, style tokens, brace blocks and character codes from e-mails."""
    acts = distinct_activities(src.activities.select("activity_id", "type_code", "description"))
    is_email = F.col("type_code") == F.lit(EMAIL_TYPE_CODE)
    return acts.select("activity_id", clean_description("description", is_email, settings.ignore_case).alias("text"))


def _strip(src: CrmSources, fn) -> DataFrame:
    acts = distinct_activities(src.activities.select("activity_id", "description"))
    return acts.where(F.col("description").isNotNull()).select("activity_id", fn(F.col("description")).alias("text"))


def strip_markup_tags(src: CrmSources) -> DataFrame:
    """Every description without its angle-bracket markup spans."""
    return _strip(src, strip_tags)


def strip_style_tokens(src: CrmSources) -> DataFrame:
    """Every description without the leftover e-mail style selector tokens."""
    return _strip(src, strip_tokens)


def strip_brace_blocks(src: CrmSources) -> DataFrame:
    """Every description without its curly-brace blocks."""
    return _strip(src, strip_braces)


def strip_html_entities(src: CrmSources) -> DataFrame:
    """Every description with its character codes deleted."""
    return _strip(src, strip_entities)


def _strip_sql(expr: str) -> str:
    return (
        "SELECT activity_id, " + expr.format(x="description") + " AS text "
        "FROM (SELECT DISTINCT activity_id, description FROM crm_activities) WHERE description IS NOT NULL"
    )


STRIP_MARKUP_TAGS_SQL = _strip_sql(TAG_SQL)
STRIP_STYLE_TOKENS_SQL = _strip_sql(TOKENS_SQL)
STRIP_BRACE_BLOCKS_SQL = _strip_sql(BRACE_SQL)
STRIP_HTML_ENTITIES_SQL = _strip_sql(ENTITY_SQL)

_SCRUB = scrub_sql("d")
EMAIL_BODY_SCRUB_SQL = f"""
WITH a AS (SELECT DISTINCT activity_id, type_code, trim(coalesce(description, ''), ' ') AS d FROM crm_activities)
SELECT activity_id, CASE WHEN type_code = 4202 AND length(d) > 0 THEN {_SCRUB} ELSE d END AS text FROM a
"""

# ---------------------------------------------------------------- labels


def activity_code_labels(src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Type and state codes of every activity with their display labels."""
    acts = distinct_activities(src.activities.select("activity_id", "type_code", "state_code"))
    return acts.select(
        "activity_id",
        "type_code",
        decode_label("type_code", settings.type_labels, UNKNOWN_LABEL).alias("type_label"),
        "state_code",
        decode_label("state_code", settings.state_labels, UNKNOWN_LABEL).alias("state_label"),
    )


ACTIVITY_CODE_LABELS_SQL = f"""
SELECT activity_id, type_code, {TYPE_CASE} AS type_label, state_code, {STATE_CASE} AS state_label
FROM (SELECT DISTINCT activity_id, type_code, state_code FROM crm_activities) a
"""


def activity_author_filter(src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Activities by a named, non-routing author, with the report's aliased
    author name."""
    acts = distinct_activities(src.activities.select("activity_id", "owner_id"))
    joined = acts.join(authors(src.owners, settings), id_key("owner_id") == F.col("_author_key"), "inner")
    return joined.select(
        "activity_id",
        "author",
        alias_names("author", settings.author_aliases, settings.ignore_case).alias("created_by"),
    )


ACTIVITY_AUTHOR_FILTER_SQL = """
WITH a AS (SELECT DISTINCT activity_id, owner_id FROM crm_activities),
w AS (SELECT upper(owner_id) AS k, name FROM crm_owners
      WHERE name IS NOT NULL AND NOT starts_with(lower(name), 'crm router')
        AND NOT starts_with(lower(name), 'excluded user'))
SELECT a.activity_id, w.name AS author, regexp_replace(w.name, 'Service Account', 'System', 'gi') AS created_by
FROM a JOIN w ON w.k = upper(a.owner_id)
"""


def activity_sample_by_type(
    src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """A reproducible Bernoulli sample of activities: each activity is kept
    when a seeded hash of its id falls below the fraction, so every type is
    sampled at the same rate and reruns give the same rows."""
    acts = distinct_activities(src.activities.select("activity_id", "type_code"))
    buckets = 1_000_000
    keep = F.pmod(F.xxhash64(F.lit(seed), F.col("activity_id")), F.lit(buckets)) < F.lit(int(fraction * buckets))
    return acts.where(keep).select(
        "activity_id", "type_code", decode_label("type_code", settings.type_labels, UNKNOWN_LABEL).alias("type_label")
    )


# ---------------------------------------------------------------- targets


def regarding_targets(src: CrmSources) -> DataFrame:
    """Every record an activity can regard, one row per upper-cased id."""
    return (
        src.contacts.select(id_key("contact_id").alias("_key"), F.lit("contact").alias("target_kind"),
                            F.col("full_name").alias("current_name"))
        .unionByName(
            src.opportunities.select(id_key("opportunity_id").alias("_key"), F.lit("opportunity").alias("target_kind"),
                                     F.col("name").alias("current_name"))
        )
        .unionByName(
            src.accounts.select(id_key("account_id").alias("_key"), F.lit("account").alias("target_kind"),
                                F.lit(None).cast("string").alias("current_name"))
        )
    )


def _with_targets(src: CrmSources, acts: DataFrame, settings: ReportSettings, how: str) -> DataFrame:
    acts = acts.withColumn("_key", id_key("regarding_id"))
    hot = find_hot_keys(acts, "_key", settings.hot_key_rows)
    return join_on_key(acts, regarding_targets(src), "_key", hot, spread_by="activity_id",
                       rows_per_task=settings.rows_per_task, how=how)


def activity_regarding_resolution(src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """What each activity regards: a contact, an opportunity, an account,
    nothing, or a record that does not exist; one join against the union of
    the three record tables."""
    acts = distinct_activities(src.activities.select("activity_id", "regarding_id", "regarding_name"))
    joined = _with_targets(src, acts, settings, "left")
    kind = (
        F.when(F.col("regarding_id").isNull(), F.lit("none"))
        .when(F.col("target_kind").isNotNull(), F.col("target_kind"))
        .otherwise(F.lit("dangling"))
    )
    matches = F.when(
        F.col("target_kind").isin("contact", "opportunity"),
        F.coalesce(F.col("regarding_name") == F.col("current_name"), F.lit(False)),
    )
    return joined.select("activity_id", F.col("_key").alias("regarding_id"), kind.alias("target_kind"),
                         matches.alias("name_matches"))


ACTIVITY_REGARDING_RESOLUTION_SQL = """
WITH a AS (SELECT DISTINCT activity_id, regarding_id, regarding_name FROM crm_activities),
t AS (SELECT upper(contact_id) AS k, 'contact' AS kind, full_name AS nm FROM crm_contacts
      UNION ALL SELECT upper(opportunity_id), 'opportunity', name FROM crm_opportunities
      UNION ALL SELECT upper(account_id), 'account', NULL FROM crm_accounts)
SELECT a.activity_id, upper(a.regarding_id) AS regarding_id,
       CASE WHEN a.regarding_id IS NULL THEN 'none' WHEN t.kind IS NOT NULL THEN t.kind ELSE 'dangling' END AS target_kind,
       CASE WHEN t.kind IN ('contact', 'opportunity') THEN coalesce(a.regarding_name = t.nm, false) END AS name_matches
FROM a LEFT JOIN t ON t.k = upper(a.regarding_id)
"""


def regarding_name_drift(src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Display names on activities that differ from the regarded contact's
    or opportunity's current name."""
    acts = distinct_activities(src.activities.select("activity_id", "regarding_id", "regarding_name"))
    joined = _with_targets(src, acts.where(F.col("regarding_id").isNotNull()), settings, "inner")
    drift = joined.where(
        F.col("target_kind").isin("contact", "opportunity")
        & F.col("regarding_name").isNotNull()
        & (F.col("current_name").isNull() | (F.col("regarding_name") != F.col("current_name")))
    )
    return drift.groupBy(F.col("_key").alias("record_id"), "regarding_name", "current_name").agg(
        F.count(F.lit(1)).alias("activities")
    )


REGARDING_NAME_DRIFT_SQL = """
WITH a AS (SELECT DISTINCT activity_id, regarding_id, regarding_name FROM crm_activities),
t AS (SELECT upper(contact_id) AS k, full_name AS nm FROM crm_contacts
      UNION ALL SELECT upper(opportunity_id), name FROM crm_opportunities)
SELECT t.k AS record_id, a.regarding_name, t.nm AS current_name, count(*) AS activities
FROM a JOIN t ON t.k = upper(a.regarding_id)
WHERE a.regarding_name IS NOT NULL AND (t.nm IS NULL OR a.regarding_name <> t.nm)
GROUP BY t.k, a.regarding_name, t.nm
"""

# ---------------------------------------------------------------- profiles


def owner_monthly_activity(src: CrmSources) -> DataFrame:
    """Activities per author, calendar month and type over all activities."""
    acts = distinct_activities(src.activities.select("activity_id", "owner_id", "created_on", "type_code"))
    return (
        acts.where(F.col("created_on").isNotNull())
        .groupBy(id_key("owner_id").alias("owner_id"), month_start("created_on").alias("month"), "type_code")
        .agg(F.count(F.lit(1)).alias("activities"))
    )


OWNER_MONTHLY_ACTIVITY_SQL = """
SELECT upper(owner_id) AS owner_id, CAST(date_trunc('month', created_on) AS DATE) AS month, type_code,
       count(*) AS activities
FROM (SELECT DISTINCT activity_id, owner_id, created_on, type_code FROM crm_activities)
WHERE created_on IS NOT NULL GROUP BY ALL
"""


def activity_hourly_profile(src: CrmSources) -> DataFrame:
    """Activities by weekday (1 = Monday) and hour of the wall time."""
    acts = distinct_activities(src.activities.select("activity_id", "created_on", "type_code"))
    return (
        acts.where(F.col("created_on").isNotNull())
        .groupBy((F.weekday("created_on") + 1).alias("weekday"), F.hour("created_on").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("activities"),
            F.count(F.when(F.col("type_code") == EMAIL_TYPE_CODE, F.lit(1))).alias("email_activities"),
        )
    )


ACTIVITY_HOURLY_PROFILE_SQL = """
SELECT CAST(isodow(created_on) AS INTEGER) AS weekday, CAST(hour(created_on) AS INTEGER) AS hour,
       count(*) AS activities, count(*) FILTER (WHERE type_code = 4202) AS email_activities
FROM (SELECT DISTINCT activity_id, created_on, type_code FROM crm_activities)
WHERE created_on IS NOT NULL GROUP BY ALL
"""

# Letters or decimal digits form a subject term; anything else separates terms.
TERM_SEPARATOR = r"[^\p{L}\p{Nd}]+"


def approx_top_subject_terms(src: CrmSources, top: int = 100) -> DataFrame:
    """The most frequent subject terms.  Counting is exact: a distributed
    aggregation combined map-side, so frequent terms never collect in one
    task; the top-k cut is the feature of the report."""
    acts = distinct_activities(src.activities.select("activity_id", "subject")).where(F.col("subject").isNotNull())
    terms = acts.select(F.explode(F.split(F.lower("subject"), TERM_SEPARATOR)).alias("term")).where(F.col("term") != "")
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("approx_count"))
    return counts.orderBy(F.col("approx_count").desc(), F.col("term")).limit(top)


def approx_authors_per_month(src: CrmSources, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct authors per month (HyperLogLog++)."""
    acts = src.activities.where(F.col("created_on").isNotNull() & F.col("owner_id").isNotNull())
    return acts.groupBy(month_start("created_on").alias("month")).agg(
        F.approx_count_distinct(id_key("owner_id"), rsd).cast("double").alias("approx_authors")
    )
