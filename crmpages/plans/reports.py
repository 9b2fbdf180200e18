"""The paged wide reports: one row per page of an entity's history, newest
first, ``page_size`` activities side by side, plus one header-only row for each
eligible entity without a qualifying activity.

Plan shape (per report):

* a narrow profiling pass over the feed keys gives the history sizes, the
  slot count N = min(longest history, page size) and the summary counters;
* the build pass cleans the feed rows (scrubbed e-mail bodies, clipped
  subjects, aliased authors), ranks them per entity (hot entities by the
  distributed ranking), pivots each (entity, page) group - bounded by the page
  size - and joins the entity header after the pivot, so long header text is
  not carried through the shuffle;
* inactive entities are an anti join of the eligible entities with the sizes.

Header values are clipped to their column widths; opportunities with a NULL
status cannot fill the required Status column and are held back in a
quarantine instead of failing the whole write.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmpages.config import DEFAULT_SETTINGS, EMAIL_TYPE_CODE, ReportSettings
from crmpages.functions.columns import alias_names, blank_if_null, clip, decode_or_code, to_minute, trim_spaces
from crmpages.functions.text import clean_description
from crmpages.operators.joins import join_on_key
from crmpages.operators.ordering import assign_slots, hot_partitions, newest_first, running_sum_hot, running_sum_plain
from crmpages.operators.reshape import PageSpec, expand_slots, page_groups
from crmpages.operators.skew import union_all
from crmpages.plans.feeds import KEY, Feed, contact_feed_internal, opportunity_feed_internal
from crmpages.sources.readers import CrmSources


@dataclass(frozen=True)
class HeaderColumn:
    name: str
    width: int | None
    required: bool = False


CONTACT_HEADER = (
    HeaderColumn("owner", 160),
    HeaderColumn("contact", 300),
    HeaderColumn("contact_id", None, True),
    HeaderColumn("account", 160),
    HeaderColumn("lead_source", 128),
    HeaderColumn("contact_description", None),
)

OPPORTUNITY_HEADER = (
    HeaderColumn("owner", 160, True),
    HeaderColumn("opportunity", 300, True),
    HeaderColumn("opportunity_id", None),
    HeaderColumn("status", 10, True),
    HeaderColumn("invoice_customer", 160),
    HeaderColumn("primary_contact", 160),
    HeaderColumn("opportunity_partner", 160),
    HeaderColumn("opportunity_end_user", 160),
    HeaderColumn("lead_source", 128),
    HeaderColumn("inside_sales_support", 160),
)


@dataclass(frozen=True)
class ReportSpec:
    kind: str
    id_column: str
    name_column: str
    procedure: str
    header: tuple[HeaderColumn, ...]

    @property
    def header_names(self) -> list[str]:
        return [h.name for h in self.header]


CONTACT_REPORT = ReportSpec("contact", "contact_id", "contact", "Activity per Contact", CONTACT_HEADER)
OPPORTUNITY_REPORT = ReportSpec(
    "opportunity", "opportunity_id", "opportunity", "Activity per Opportunity", OPPORTUNITY_HEADER
)


def feed_for(spec: ReportSpec, src: CrmSources, settings: ReportSettings, hot=None) -> Feed:
    if spec.kind == "contact":
        return contact_feed_internal(src, settings, hot)
    return opportunity_feed_internal(src, settings, hot)


# ---------------------------------------------------------------- headers


def active_header(spec: ReportSpec, settings: ReportSettings) -> list[Column]:
    """Header values of a paged row, from the entity; the name comes from the
    page's slot-1 activity and is added by the caller."""
    if spec.kind == "contact":
        return [
            blank_if_null("owner_name").alias("owner"),
            blank_if_null("account_name").alias("account"),
            blank_if_null("lead_source_name").alias("lead_source"),
            trim_spaces(blank_if_null("contact_desc")).alias("contact_description"),
        ]
    return [
        blank_if_null("owner_name").alias("owner"),
        decode_or_code("opp_state_code", settings.status_labels).alias("status"),
        blank_if_null("customer_name").alias("invoice_customer"),
        blank_if_null("primary_contact_name").alias("primary_contact"),
        blank_if_null("partner_name").alias("opportunity_partner"),
        blank_if_null("end_user_name").alias("opportunity_end_user"),
        blank_if_null("lead_source_name").alias("lead_source"),
        blank_if_null("inside_sales_name").alias("inside_sales_support"),
    ]


def backfill_header(spec: ReportSpec, settings: ReportSettings) -> list[Column]:
    """Header values of an inactive entity's row (the entity's own name;
    contact lead source NULL kept; description not trimmed)."""
    if spec.kind == "contact":
        return [
            blank_if_null("owner_name").alias("owner"),
            F.col("full_name").alias("contact"),
            F.col(KEY).alias("contact_id"),
            blank_if_null("account_name").alias("account"),
            F.col("lead_source_name").alias("lead_source"),
            blank_if_null("contact_desc").alias("contact_description"),
        ]
    return [
        blank_if_null("owner_name").alias("owner"),
        F.col("name").alias("opportunity"),
        F.col(KEY).alias("opportunity_id"),
        decode_or_code("opp_state_code", settings.status_labels).alias("status"),
        blank_if_null("customer_name").alias("invoice_customer"),
        blank_if_null("primary_contact_name").alias("primary_contact"),
        blank_if_null("partner_name").alias("opportunity_partner"),
        blank_if_null("end_user_name").alias("opportunity_end_user"),
        blank_if_null("lead_source_name").alias("lead_source"),
        blank_if_null("inside_sales_name").alias("inside_sales_support"),
    ]


# ---------------------------------------------------------------- profile


@dataclass
class Profile:
    longest: int | None
    paged_rows: int
    activities: int
    n_slots: int


def history_sizes(keys: DataFrame) -> DataFrame:
    """Qualifying activities per entity (``_key``, ``activities``), and whether it is ``reportable``."""
    return keys.groupBy(KEY).agg(F.count(F.lit(1)).alias("activities"), F.bool_or("reportable").alias("reportable"))


def profile(sizes: DataFrame, page_size: int) -> Profile:
    """Counters of the entities that the report can hold; the slots suffice for all others too."""
    shown = F.when(F.col("reportable"), F.col("activities"))
    row = sizes.agg(
        F.max("activities").alias("longest_of_all"),
        F.max(shown).alias("longest"),
        F.coalesce(F.sum(F.ceil(shown / F.lit(page_size))), F.lit(0)).alias("paged_rows"),
        F.coalesce(F.sum(shown), F.lit(0)).alias("activities"),
    ).collect()[0]
    longest = None if row["longest"] is None else int(row["longest"])
    n_slots = min(row["longest_of_all"] or 0, page_size)
    return Profile(longest, int(row["paged_rows"]), int(row["activities"]), n_slots)


def _reportable(spec: ReportSpec, df: DataFrame) -> DataFrame:
    """Rows the report can hold: opportunities need a status."""
    return df if spec.kind == "contact" else df.where(F.col("opp_state_code").isNotNull())


# ---------------------------------------------------------------- build


@dataclass
class ReportBuild:
    """A built report: ``report`` is the wide, clipped form; ``compact`` holds
    the unclipped headers, ``range`` and the packed slot array ``_slots``."""

    spec: ReportSpec
    report: DataFrame
    compact: DataFrame
    backfill: DataFrame
    quarantine: DataFrame | None
    feed: Feed
    profile: Profile
    started: float = field(default_factory=time.time)

    @property
    def inactive(self) -> DataFrame:
        return self.backfill


def _clean_slots(df: DataFrame, settings: ReportSettings) -> DataFrame:
    """The slot values of activities.  Done before any shuffle, as scrubbed e-mail bodies are much smaller."""
    is_email = F.col("type_code") == F.lit(EMAIL_TYPE_CODE)
    return df.select(
        F.col(KEY),
        F.col("activity_id"),
        F.col("created_on").alias("_ts"),
        alias_names(blank_if_null("author"), settings.author_aliases, settings.ignore_case).alias("created_by"),
        blank_if_null("type").alias("type"),
        F.col("state"),
        clip(blank_if_null("subject"), 200).alias("subject"),
        clean_description("description", is_email, settings.ignore_case).alias("description"),
        blank_if_null(clip("regarding_name", 300)).alias("_page_name"),
    )


def rank_feed_parts(feed: Feed, parts: list[DataFrame], ts: str, settings: ReportSettings) -> list[DataFrame]:
    """Rank rows newest first within each entity: the cold part by a window,
    the hot part (if any) by the distributed ranking."""
    order = newest_first(ts, "activity_id")
    out = [running_sum_plain(parts[0], KEY, order, "rank")]
    if len(parts) > 1:
        out.append(running_sum_hot(parts[1], KEY, order, "rank", None, hot_partitions(feed.hot, settings.rows_per_task)))
    return out


def build_report(
    spec: ReportSpec,
    src: CrmSources,
    settings: ReportSettings = DEFAULT_SETTINGS,
    n_slots: int | None = None,
    hot: dict[str, int] | None = None,
) -> ReportBuild:
    started = time.time()
    feed = feed_for(spec, src, settings, hot)
    sizes = history_sizes(feed.keys)
    if n_slots is None:
        prof = profile(sizes, settings.page_size)
    else:
        # A fixed slot count needs no profiling action; counters stay unknown.
        prof = Profile(None, -1, -1, n_slots)
    n = prof.n_slots
    cleaned = feed.joined(_reportable(spec, feed.eligible).select(KEY), _clean_slots(feed.activities, settings))
    ranked = rank_feed_parts(feed, cleaned, "_ts", settings)
    page_spec = PageSpec(KEY, settings.page_size, n, carry_first=("_page_name",))
    pages = union_all([
        page_groups(assign_slots(p, "rank", settings.page_size).withColumn("created_on", to_minute("_ts")), page_spec)
        for p in ranked
    ])

    entities = _reportable(spec, feed.entities)
    headers = entities.select(F.col(KEY), *active_header(spec, settings))
    with_header = join_on_key(pages, headers, KEY, feed.hot, spread_by="range", rows_per_task=settings.rows_per_task)
    active = with_header.select(
        *[
            F.col("_page_name").alias(h.name)
            if h.name == spec.name_column
            else (F.col(KEY).alias(h.name) if h.name == spec.id_column else F.col(h.name))
            for h in spec.header
        ],
        F.col("range"),
        F.col("_slots"),
    )

    backfill_entities = entities.join(sizes.select(KEY), KEY, "left_anti")
    backfill = backfill_entities.select(
        *backfill_header(spec, settings),
        F.lit(None).cast("int").alias("range"),
        F.lit(None).cast(pages.schema["_slots"].dataType).alias("_slots"),
    )
    compact = active.unionByName(backfill)
    # One wide projection at the very end: clip the headers, lay out the slots.
    report = compact.selectExpr(
        *[f"substring({h.name}, 1, {h.width}) AS {h.name}" if h.width else h.name for h in spec.header],
        "range",
        *expand_slots(n),
    )
    quarantine = None
    if spec.kind == "opportunity":
        quarantine = feed.entities.where(F.col("opp_state_code").isNull()).select(
            F.col(KEY).alias("opportunity_id"), F.col("name").alias("opportunity"), F.lit("NULL status").alias("reason")
        )
    return ReportBuild(spec, report, compact, backfill, quarantine, feed, prof, started)


def contact_activity_report(src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The wide contact report with backfill rows."""
    return build_report(CONTACT_REPORT, src, settings).report


def opportunity_activity_report(src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The wide opportunity report with backfill rows (NULL-status deals held back)."""
    return build_report(OPPORTUNITY_REPORT, src, settings).report


# ---------------------------------------------------------------- summaries


def elapsed_text(seconds: float) -> str:
    s = int(seconds)
    return f"{s // 3600:02d}:{(s % 3600) // 60:02d}:{s % 60:02d}"


SUMMARY_COLUMNS = {
    "contact": (
        "number_of_contact_rows",
        "number_of_activities",
        "max_activities_per_contact",
        "contacts_with_zero_activities",
    ),
    "opportunity": (
        "number_of_opportunity_rows",
        "number_of_activities",
        "max_activities_per_opportunity",
        "opportunities_with_zero_activities",
    ),
}


@dataclass
class SummaryCounts:
    procedure: str
    paged_rows: int
    activities: int
    longest: int | None
    inactive: int
    elapsed: str


def summary_counts(spec: ReportSpec, src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS, hot=None) -> SummaryCounts:
    """The four run counters from the narrow profiling pass alone."""
    started = time.time()
    feed = feed_for(spec, src, settings, hot)
    sizes = history_sizes(feed.keys)
    prof = profile(sizes, settings.page_size)
    inactive = _reportable(spec, feed.eligible).join(sizes.select(KEY), KEY, "left_anti").count()
    return SummaryCounts(
        spec.procedure, prof.paged_rows, prof.activities, prof.longest, int(inactive), elapsed_text(time.time() - started)
    )


def summary_frame(spark: SparkSession, spec: ReportSpec, counts: SummaryCounts) -> DataFrame:
    names = SUMMARY_COLUMNS[spec.kind]
    schema = (
        f"procedure string, {names[0]} int, {names[1]} int, {names[2]} int, {names[3]} int, time_elapsed string"
    )
    row = (counts.procedure, counts.paged_rows, counts.activities, counts.longest, counts.inactive, counts.elapsed)
    return spark.createDataFrame([row], schema)


def contact_report_summary(src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    return summary_frame(src.spark, CONTACT_REPORT, summary_counts(CONTACT_REPORT, src, settings))


def opportunity_report_summary(src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    return summary_frame(src.spark, OPPORTUNITY_REPORT, summary_counts(OPPORTUNITY_REPORT, src, settings))


# ---------------------------------------------------------------- header rows


def report_header_rows(spec: ReportSpec, src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS,
                       keep_quarantined: bool = True) -> DataFrame:
    """Header values of every report row before clipping, computed from a
    narrow ranking (no slot payload): one row per page from its slot-1
    activity, one per inactive entity.  With ``keep_quarantined`` the
    NULL-status opportunities are included as a report without quarantine
    would hold them."""
    feed = feed_for(spec, src, settings)
    parts = [p.select(KEY, "activity_id", F.col("created_on").alias("_ts"),
                      blank_if_null("regarding_name").alias("_page_name")) for p in feed.parts]
    if not keep_quarantined:
        parts = [_reportable(spec, p) for p in parts]
    ranked = union_all(rank_feed_parts(feed, parts, "_ts", settings))
    firsts = ranked.where(F.pmod(F.col("rank") - 1, F.lit(settings.page_size)) == 0).select(KEY, "rank", "_page_name")
    entities = feed.entities if keep_quarantined else _reportable(spec, feed.entities)
    headers = entities.select(F.col(KEY), *active_header(spec, settings))
    active = join_on_key(firsts, headers, KEY, feed.hot, spread_by="rank", rows_per_task=settings.rows_per_task).select(
        *[F.col("_page_name").alias(h.name) if h.name == spec.name_column
          else (F.col(KEY).alias(h.name) if h.name == spec.id_column else F.col(h.name)) for h in spec.header]
    )
    used = union_all([p.select(KEY) for p in feed.parts]).distinct()
    backfill = entities.join(used, KEY, "left_anti").select(*backfill_header(spec, settings))
    return active.unionByName(backfill)


def header_violations(headers: DataFrame, spec: ReportSpec) -> DataFrame:
    """Per header column: required values that are NULL, and values longer
    than the column width (code points, trailing spaces ignored)."""
    from crmpages.functions.columns import text_length

    aggs = []
    for h in spec.header:
        nulls = F.count_if(F.col(h.name).isNull()) if h.required else F.lit(0)
        over = F.count_if(text_length(h.name) > F.lit(h.width)) if h.width else F.lit(0)
        aggs += [nulls.cast("long").alias(f"n{len(aggs)}"), over.cast("long").alias(f"n{len(aggs) + 1}")]
    row = headers.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(h.name).alias("column_name"), F.col(f"n{2 * i}").alias("nulls"),
                 F.col(f"n{2 * i + 1}").alias("over_width"))
        for i, h in enumerate(spec.header)
    ])
    return row.select(F.explode(entries).alias("e")).select(
        F.lit(spec.kind).alias("report"), "e.column_name", "e.nulls", "e.over_width"
    )


def report_column_violations(src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Required NULLs and over-long header values of both reports, before
    clipping and before holding back NULL-status opportunities."""
    return header_violations(report_header_rows(CONTACT_REPORT, src, settings), CONTACT_REPORT).unionByName(
        header_violations(report_header_rows(OPPORTUNITY_REPORT, src, settings), OPPORTUNITY_REPORT)
    )


# ---------------------------------------------------------------- reference SQL


def _report_sql(spec: ReportSpec, n_slots: int = 50) -> str:
    """The wide report in SQL with conditional aggregates per slot."""
    from crmpages.plans.sql_common import scrub_sql, with_feeds

    feed, ent = ("cfeed", "contact_ent") if spec.kind == "contact" else ("ofeed", "opp_ent")
    keep = "" if spec.kind == "contact" else " WHERE opp_state_code IS NOT NULL"
    fields = [("Created On", "con"), ("Created By", "cb"), ("Type", "ty"), ("State", "st"), ("Subject", "su"),
              ("Description", "de")]
    pivots = ",\n".join(
        f'max(CASE WHEN slot = {i} THEN {src} END) AS "{i} {name}"' for i in range(1, n_slots + 1) for name, src in fields
    )
    slot_cols = ", ".join(f'p."{i} {name}"' for i in range(1, n_slots + 1) for name, _ in fields)
    nulls = ", ".join(
        f'CAST(NULL AS {"TIMESTAMP" if name == "Created On" else "VARCHAR"}) AS "{i} {name}"'
        for i in range(1, n_slots + 1) for name, _ in fields
    )

    def w(expr: str, col: str) -> str:
        h = next(x for x in spec.header if x.name == col)
        return f"substr({expr}, 1, {h.width})" if h.width else expr

    if spec.kind == "contact":
        active = [w("coalesce(e.owner_name, '')", "owner"), w("p.nm", "contact"), "p.k",
                  w("coalesce(e.account_name, '')", "account"), w("coalesce(e.lead_source_name, '')", "lead_source"),
                  "trim(coalesce(e.contact_desc, ''), ' ')"]
        backfill = [w("coalesce(owner_name, '')", "owner"), w("full_name", "contact"), "k",
                    w("coalesce(account_name, '')", "account"), w("lead_source_name", "lead_source"),
                    "coalesce(contact_desc, '')"]
    else:
        rest = [("customer_name", "invoice_customer"), ("primary_contact_name", "primary_contact"),
                ("partner_name", "opportunity_partner"), ("end_user_name", "opportunity_end_user"),
                ("lead_source_name", "lead_source"), ("inside_sales_name", "inside_sales_support")]
        active = [w("coalesce(e.owner_name, '')", "owner"), w("p.nm", "opportunity"), "p.k", w("e.status", "status")]
        active += [w(f"coalesce(e.{c}, '')", n) for c, n in rest]
        backfill = [w("coalesce(owner_name, '')", "owner"), w("name", "opportunity"), "k", w("status", "status")]
        backfill += [w(f"coalesce({c}, '')", n) for c, n in rest]
    names = spec.header_names
    active_sel = ", ".join(f"{e} AS {n}" for e, n in zip(active, names))
    backfill_sel = ", ".join(f"{e} AS {n}" for e, n in zip(backfill, names))
    body = f"""
, r AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY created_on DESC NULLS LAST, activity_id) AS rn
        FROM {feed}{keep}),
c AS (SELECT k, CAST((rn - 1) // 50 + 1 AS INTEGER) AS rng, CAST((rn - 1) % 50 + 1 AS INTEGER) AS slot,
             date_trunc('minute', created_on) AS con,
             regexp_replace(coalesce(author, ''), 'Service Account', 'System', 'gi') AS cb,
             coalesce(type, '') AS ty, state AS st, substr(coalesce(subject, ''), 1, 200) AS su,
             CASE WHEN type_code = 4202 AND length(d) > 0 THEN {scrub_sql("d")} ELSE d END AS de,
             coalesce(substr(regarding_name, 1, 300), '') AS nm
      FROM (SELECT *, trim(coalesce(description, ''), ' ') AS d FROM r)),
p AS (SELECT k, rng, max(CASE WHEN slot = 1 THEN nm END) AS nm,
{pivots}
      FROM c GROUP BY k, rng)
SELECT {active_sel}, p.rng AS range, {slot_cols}
FROM p JOIN {ent} e ON e.k = p.k
UNION ALL
SELECT {backfill_sel}, CAST(NULL AS INTEGER) AS range, {nulls}
FROM {ent} WHERE k NOT IN (SELECT k FROM {feed}){keep.replace("WHERE", "AND")}
"""
    return with_feeds(body)


CONTACT_ACTIVITY_REPORT_SQL = _report_sql(CONTACT_REPORT)
OPPORTUNITY_ACTIVITY_REPORT_SQL = _report_sql(OPPORTUNITY_REPORT)


def _violations_sql() -> str:
    """Header checks of both reports in SQL: page headers from each page's
    first activity plus backfill rows, NULL-status opportunities included."""
    from crmpages.plans.sql_common import with_feeds

    def headers(spec: ReportSpec) -> tuple[list[str], list[str]]:
        if spec.kind == "contact":
            return (["coalesce(e.owner_name, '')", "f.nm", "f.k", "coalesce(e.account_name, '')",
                     "coalesce(e.lead_source_name, '')", "trim(coalesce(e.contact_desc, ''), ' ')"],
                    ["coalesce(owner_name, '')", "full_name", "k", "coalesce(account_name, '')", "lead_source_name",
                     "coalesce(contact_desc, '')"])
        rest = ["customer_name", "primary_contact_name", "partner_name", "end_user_name", "lead_source_name",
                "inside_sales_name"]
        return (["coalesce(e.owner_name, '')", "f.nm", "f.k", "e.status"] + [f"coalesce(e.{c}, '')" for c in rest],
                ["coalesce(owner_name, '')", "name", "k", "status"] + [f"coalesce({c}, '')" for c in rest])

    parts, checks = [], []
    for spec in (CONTACT_REPORT, OPPORTUNITY_REPORT):
        feed, ent, tag = ("cfeed", "contact_ent", "c") if spec.kind == "contact" else ("ofeed", "opp_ent", "o")
        act, back = headers(spec)
        cols = ", ".join(f"{e} AS {h}" for e, h in zip(act, spec.header_names))
        bcols = ", ".join(f"{e} AS {h}" for e, h in zip(back, spec.header_names))
        parts.append(f"""
, {tag}_first AS (SELECT k, nm FROM (
      SELECT k, coalesce(regarding_name, '') AS nm,
             row_number() OVER (PARTITION BY k ORDER BY created_on DESC NULLS LAST, activity_id) AS rn FROM {feed})
    WHERE (rn - 1) % 50 = 0),
{tag}_rows AS (SELECT {cols} FROM {tag}_first f JOIN {ent} e ON e.k = f.k
    UNION ALL SELECT {bcols} FROM {ent} WHERE k NOT IN (SELECT k FROM {feed}))""")
        for h in spec.header:
            nulls = f"count(*) FILTER (WHERE {h.name} IS NULL)" if h.required else "count(*) FILTER (WHERE false)"
            over = (f"count(*) FILTER (WHERE length(rtrim({h.name}, ' ')) > {h.width})" if h.width
                    else "count(*) FILTER (WHERE false)")
            checks.append(f"SELECT '{spec.kind}' AS report, '{h.name}' AS column_name, CAST({nulls} AS BIGINT) AS nulls, "
                          f"CAST({over} AS BIGINT) AS over_width FROM {tag}_rows")
    return with_feeds("".join(parts) + "\n" + "\nUNION ALL ".join(checks))


REPORT_COLUMN_VIOLATIONS_SQL = _violations_sql()
