"""What the published reports cannot hold: opportunities without a status, and
values or slots that the pending changes would add beyond the published columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmpages.config import DEFAULT_SETTINGS, ReportSettings
from crmpages.functions.columns import id_key, text_length
from crmpages.operators.ordering import assign_slots
from crmpages.operators.reshape import SLOT_FIELDS, SLOT_SOURCE
from crmpages.operators.skew import union_all
from crmpages.plans.changes import ACTIVITY_CHANGE_MERGE_SQL, merged_activities
from crmpages.plans.feeds import KEY, Feed, hot_regarding_keys, opportunity_feed_internal
from crmpages.plans.histories import CONTACT_SLOT_LAYOUT_SQL, OPPORTUNITY_SLOT_LAYOUT_SQL, slot_layout
from crmpages.plans.reports import CONTACT_REPORT, OPPORTUNITY_REPORT, ReportSpec, feed_for, rank_feed_parts
from crmpages.plans.sql_common import with_feeds
from crmpages.sinks.tables import publish_tables, read_published
from crmpages.sources.readers import CrmSources

INTAKE_TABLE = "opportunity_report_intake"
HELD_BACK = "held back"
UNBOUNDED = 2**31 - 1


def opportunity_intake(src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every eligible opportunity with its report size, and ``outcome`` with the reason if it has no status."""
    sizes = opportunity_feed_internal(src, settings).keys.groupBy(KEY).agg(F.count("*").alias("activities"))
    extended = src.opportunity_ext.select(id_key("opportunity_id").alias(KEY)).distinct()
    eligible = src.opportunities.where("campaign_id is not null").select(id_key("opportunity_id").alias(KEY), "name", "state_code")
    eligible = eligible.join(extended, KEY, "left_semi").join(sizes, KEY, "left")
    activities = F.coalesce("activities", F.lit(0)).cast("long")
    held_back = F.col("state_code").isNull()
    return eligible.select(
        F.col(KEY).alias("opportunity_id"),
        F.col("name").alias("opportunity"),
        F.when(held_back, "Status is NULL").alias("reason"),
        activities.alias("activities"),
        F.greatest(F.ceil(activities / settings.page_size), F.lit(1)).cast("int").alias("report_rows"),
        F.when(held_back, HELD_BACK).otherwise("accepted").alias("outcome"),
    )


def opportunity_report_quarantine(src: CrmSources, root: str, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Splits the eligible opportunities in one write into accepted and held-back ones; returns the latter."""
    intake = opportunity_intake(src, settings)
    publish_tables(src.spark, root, {INTAKE_TABLE: intake}, partition_by={INTAKE_TABLE: ["outcome"]})
    written = read_published(src.spark, root, INTAKE_TABLE, intake.schema)
    return written.where(F.col("outcome") == HELD_BACK).drop("outcome")


OPPORTUNITY_REPORT_QUARANTINE_SQL = with_feeds("""
SELECT e.k AS opportunity_id, e.name AS opportunity, 'Status is NULL' AS reason, count(f.activity_id) AS activities,
       CAST(greatest(ceil(count(f.activity_id) / 50.0), 1) AS INTEGER) AS report_rows
FROM opp_ent e LEFT JOIN ofeed f ON f.k = e.k WHERE e.opp_state_code IS NULL GROUP BY e.k, e.name
""")


def text_lengths(rows: DataFrame) -> DataFrame:
    """Activities or changes with the length of each long text in its place, which is all that widths are checked against."""
    return rows.withColumns({
        "regarding_name": F.lit(None).cast("string"),
        "subject": text_length("subject"),
        "description": text_length("description"),
    })


def slot_violations(spec: ReportSpec, published: list[tuple[str, int | None]], feed: Feed,
                    settings: ReportSettings) -> DataFrame:
    """For each slot column before or after: whether the published report lacks
    it, and how many new values do not fit.

    ``published`` holds the names and widths of the slot columns, at most six for
    each slot of a page; ``feed`` the new activities with ``text_lengths``.  All
    new values are checked in one aggregation by slot.
    """
    widths = {name.split(" ", 1)[1]: width for name, width in published}
    n_slots = len(published) // len(SLOT_FIELDS)

    rows = feed.activities.select(KEY, "activity_id", "created_on", F.col("author").alias("created_by"), "type", "state",
                                  "subject", "description")
    ranked = rank_feed_parts(feed, feed.joined(feed.eligible.select(KEY), rows), "created_on", settings)
    placed = assign_slots(union_all(ranked), "rank", settings.page_size)
    length = {c: text_length(c) for c in ("created_by", "type", "state")} | {c: F.col(c) for c in ("subject", "description")}
    length["created_on"] = F.when(F.col("created_on").isNotNull(), 0)
    if spec.kind == "contact":
        length["description"] = F.coalesce("description", F.lit(0))  # this report shows a missing description as blank
    counts = []
    for (field, _), source in zip(SLOT_FIELDS, SLOT_SOURCE, strict=True):
        width = widths.get(field)
        # A missing column holds no value, not even a blank one.
        longest = F.when(F.col("slot") > n_slots, -1).otherwise(UNBOUNDED if width is None else width)
        counts.append(F.count_if(length[source] > longest).alias(field))
    by_slot = placed.groupBy("slot").agg(*counts)
    cells = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("over_width")) for f, _ in SLOT_FIELDS]))
    after = by_slot.select("slot", cells.alias("c")).select(
        F.concat_ws(" ", F.col("slot").cast("string"), "c.field").alias("column_name"), "c.over_width"
    )
    before = placed.sparkSession.createDataFrame(
        [(n, w, False) for n, w in published], "column_name string, width int, missing boolean"
    )
    return before.join(after, "column_name", "full").select(
        F.lit(spec.kind).alias("report"), "column_name", F.coalesce("missing", F.lit(True)).alias("missing"), "width",
        F.coalesce("over_width", F.lit(0)).cast("long").alias("over_width"),
    )


def report_slot_violations(src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Whether the slot columns of both published reports can hold the activities after the pending changes."""
    # Every record that is hot before or after the changes is hot in both tables together.
    regarded = src.activities.select("regarding_id").unionByName(src.activity_changes.select("regarding_id"))
    hot = hot_regarding_keys(src.with_table("crm_activities", regarded), settings)
    measured = src.with_table("crm_activities", text_lengths(src.activities)).with_table(
        "crm_activity_changes", text_lengths(src.activity_changes))
    new = src.with_table("crm_activities", merged_activities(measured))

    specs = (CONTACT_REPORT, OPPORTUNITY_REPORT)
    # Read together, and below compared together, both reports share one shuffle of the activities.
    layouts = union_all([
        slot_layout(feed_for(s, src, settings, hot), settings.page_size).withColumn("report", F.lit(s.kind)) for s in specs
    ]).collect()
    return union_all([
        slot_violations(s, [(r["column_name"], r["width"]) for r in layouts if r["report"] == s.kind],
                        feed_for(s, new, settings, hot), settings)
        for s in specs
    ])


def _slot_violations_sql() -> str:
    source = "act AS (SELECT DISTINCT * FROM crm_activities)"
    merged = with_feeds("""
, f AS (SELECT 'contact' AS report, k, activity_id, created_on, author, type, state, subject, coalesce(description, '') AS description FROM cfeed
        UNION ALL SELECT 'opportunity', k, activity_id, created_on, author, type, state, subject, description FROM ofeed),
r AS (SELECT *, (row_number() OVER (PARTITION BY report, k ORDER BY created_on DESC NULLS LAST, activity_id) - 1) % 50 + 1 AS slot FROM f)
SELECT report, slot || ' ' || field AS column_name, value FROM (
  SELECT report, slot, unnest(['Created On', 'Created By', 'Type', 'State', 'Subject', 'Description']) AS field,
         unnest([CAST(created_on AS VARCHAR), author, type, state, subject, description]) AS value FROM r)
""")
    assert source in merged
    merged = merged.replace(source, f"act AS (SELECT DISTINCT * FROM ({ACTIVITY_CHANGE_MERGE_SQL}) m)")
    return f"""
WITH old AS (SELECT 'contact' AS report, column_name, width FROM ({CONTACT_SLOT_LAYOUT_SQL}) c
             UNION ALL SELECT 'opportunity', column_name, width FROM ({OPPORTUNITY_SLOT_LAYOUT_SQL}) o),
new AS (SELECT * FROM ({merged}) v)
SELECT report, column_name, bool_and(old.column_name IS NULL) AS missing, max(width) AS width,
       count(*) FILTER (WHERE value IS NOT NULL AND (old.column_name IS NULL OR length(rtrim(value, ' ')) > width)) AS over_width
FROM old FULL JOIN new USING (report, column_name) GROUP BY report, column_name
"""


REPORT_SLOT_VIOLATIONS_SQL = _slot_violations_sql()
