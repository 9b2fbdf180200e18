"""Where every activity went: its place in a report, or the first rule that kept it out.

The feeds drop an activity at the first rule it fails.  Here the same rules only
label it, so the labels add up to all activities, and those of the two reports to
their summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmpages.config import DEFAULT_SETTINGS, ReportSettings
from crmpages.functions.columns import id_key, starts_with_any
from crmpages.operators.joins import join_on_key, lookup
from crmpages.operators.ordering import assign_slots, newest_first, running_sum
from crmpages.plans.feeds import KEY, distinct_activities, hot_regarding_keys
from crmpages.plans.sql_common import TYPE_CODES, with_feeds
from crmpages.sources.readers import CrmSources

REPORTS = {"contact": "contact report", "opportunity": "opportunity report"}


def report_records(src: CrmSources) -> DataFrame:
    """Every contact and opportunity with what decides whether a report can hold
    it.  An id that is both counts as a contact."""
    leads = src.contact_ext.where("lead_source_id is not null").select(id_key("contact_id").alias(KEY))
    contacts = src.contacts.select(id_key("contact_id").alias(KEY)).join(
        leads.distinct().withColumn("sourced", F.lit(True)), KEY, "left"
    ).select(KEY, F.lit("contact").alias("kind"), "sourced", F.lit(True).alias("has_status"))
    extended = src.opportunity_ext.select(id_key("opportunity_id").alias(KEY)).distinct()
    opportunities = src.opportunities.select(id_key("opportunity_id").alias(KEY), "campaign_id", "state_code").join(
        extended.withColumn("extended", F.lit(True)), KEY, "left"
    ).select(KEY, F.lit("opportunity").alias("kind"), F.expr("campaign_id is not null and extended").alias("sourced"),
             F.col("state_code").isNotNull().alias("has_status"))
    rest = F.struct("kind", "sourced", "has_status")
    one = contacts.unionByName(opportunities).groupBy(KEY).agg(F.min_by(rest, "kind").alias("r"))
    return one.select(KEY, "r.*")


def activity_report_reconciliation(src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row for each activity: its record, the outcome, and its page and slot if a report shows it."""
    acts = distinct_activities(src.activities.select("activity_id", "regarding_id", "owner_id", "created_on", "type_code"))
    acts = acts.withColumn(KEY, id_key("regarding_id"))
    hot = hot_regarding_keys(src, settings)
    acts = join_on_key(acts, report_records(src), KEY, hot, spread_by="activity_id", rows_per_task=settings.rows_per_task,
                       how="left")
    acts = lookup(acts, src.owners, "owner_id", "owner_id", "name", "author")
    outcome = (
        F.when(F.col("kind").isNull(), "no record")
        .when(~F.coalesce("sourced", F.lit(False)), "no campaign source")
        .when(~F.coalesce(F.col("type_code").isin(list(settings.allowed_type_codes)), F.lit(False)), "type")
        .when(F.col("author").isNull(), "no author")
        .when(starts_with_any("author", settings.excluded_author_prefixes, settings.ignore_case), "excluded author")
        .when(~F.col("has_status"), "no status")
    )
    for kind, report in REPORTS.items():
        outcome = outcome.when(F.col("kind") == kind, report)
    labelled = acts.select("activity_id", KEY, "created_on", outcome.alias("outcome"))
    shown = F.col("outcome").isin(list(REPORTS.values()))
    ranked = running_sum(labelled.where(shown), KEY, newest_first(), "rank", hot=hot, rows_per_task=settings.rows_per_task)
    placed = assign_slots(ranked, "rank", settings.page_size).select("activity_id", KEY, "outcome", "range", "slot")
    nowhere = F.lit(None).cast("int")
    others = labelled.where(~shown).select("activity_id", KEY, "outcome", nowhere.alias("range"), nowhere.alias("slot"))
    return placed.unionByName(others).withColumnRenamed(KEY, "record_id")


ACTIVITY_REPORT_RECONCILIATION_SQL = with_feeds(f"""
, shown AS (
  SELECT activity_id, 'contact report' AS outcome, k, created_on FROM cfeed
  UNION ALL SELECT activity_id, 'opportunity report', k, created_on FROM ofeed
  WHERE opp_state_code IS NOT NULL AND k NOT IN (SELECT upper(contact_id) FROM crm_contacts)
),
placed AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY created_on DESC NULLS LAST, activity_id) AS rn FROM shown)
SELECT a.activity_id, upper(a.regarding_id) AS record_id,
       CASE WHEN p.outcome IS NOT NULL THEN p.outcome
            WHEN c.contact_id IS NULL AND o.opportunity_id IS NULL THEN 'no record'
            WHEN c.contact_id IS NOT NULL AND ce.k IS NULL THEN 'no campaign source'
            WHEN c.contact_id IS NULL AND oe.k IS NULL THEN 'no campaign source'
            WHEN a.type_code IS NULL OR a.type_code NOT IN ({TYPE_CODES}) THEN 'type'
            WHEN w.name IS NULL THEN 'no author'
            WHEN lower(w.name) LIKE 'crm router%' OR lower(w.name) LIKE 'excluded user%' THEN 'excluded author'
            ELSE 'no status' END AS outcome,
       CAST((rn - 1) // 50 + 1 AS INTEGER) AS range, CAST((rn - 1) % 50 + 1 AS INTEGER) AS slot
FROM act a
LEFT JOIN placed p ON p.activity_id = a.activity_id
LEFT JOIN crm_contacts c ON upper(c.contact_id) = upper(a.regarding_id)
LEFT JOIN crm_opportunities o ON upper(o.opportunity_id) = upper(a.regarding_id)
LEFT JOIN contact_ent ce ON ce.k = upper(a.regarding_id)
LEFT JOIN opp_ent oe ON oe.k = upper(a.regarding_id)
LEFT JOIN crm_owners w ON upper(w.owner_id) = upper(a.owner_id)
""")
