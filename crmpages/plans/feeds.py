"""The two activity feeds: qualifying activities of campaign-sourced contacts
and of campaign-sourced opportunities, one row per distinct activity.

An activity qualifies when its type is one of the fourteen report types and
its author (the activity owner) is a named owner that is not a routing
account or an excluded person.  A contact is eligible when its extension row
names a lead source; an opportunity when it names a campaign and has an
extension row.  A dangling lead source or campaign still counts.

The internal feeds keep ``_key`` (the upper-cased entity id), ``activity_id``
and the raw fields the reports need; ``contact_activity_feed`` and
``opportunity_activity_feed`` project the published columns.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmpages.config import DEFAULT_SETTINGS, UNKNOWN_LABEL, ReportSettings
from crmpages.functions.columns import blank_if_null, clip, decode_label, decode_or_code, id_key
from crmpages.operators.filters import exclude_prefixes, keep_codes
from crmpages.operators.joins import lookup
from crmpages.operators.skew import find_hot_keys, split_hot, spread_join, union_all
from crmpages.plans.sql_common import CONTACT_FEED_SELECT, OPPORTUNITY_FEED_SELECT, with_feeds
from crmpages.sources.readers import CrmSources

KEY = "_key"

CONTACT_ACTIVITY_FEED_SQL = with_feeds(f"SELECT {CONTACT_FEED_SELECT} FROM cfeed")
OPPORTUNITY_ACTIVITY_FEED_SQL = with_feeds(f"SELECT {OPPORTUNITY_FEED_SELECT} FROM ofeed")

ACTIVITY_FIELDS = (
    "activity_id",
    "regarding_id",
    "regarding_name",
    "owner_id",
    "created_on",
    "type_code",
    "state_code",
    "subject",
    "description",
)


def distinct_activities(activities: DataFrame, *columns: str) -> DataFrame:
    """One row per activity id; exported pages overlap, and copies are identical.

    As copies are alike in any other ``columns`` too, rows that are partitioned by
    one of these need no further shuffle if it is named."""
    return activities.dropDuplicates([*columns, "activity_id"])


def authors(owners: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Owners allowed as activity authors: named, and not starting with an
    excluded prefix (tested on the raw name)."""
    named = exclude_prefixes(owners, "name", settings.excluded_author_prefixes, settings.ignore_case)
    return named.select(id_key("owner_id").alias("_author_key"), F.col("name").alias("author"))


def qualifying_activities(src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Activities of an allowed type with an allowed author, keyed by the
    upper-cased regarding id.  Copies are removed after the entity join."""
    acts = keep_codes(src.activities.select(*ACTIVITY_FIELDS), "type_code", settings.allowed_type_codes)
    acts = acts.join(authors(src.owners, settings), id_key("owner_id") == F.col("_author_key"), "inner")
    return acts.drop("_author_key").withColumn(KEY, id_key("regarding_id"))


def hot_regarding_keys(src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS) -> dict[str, int]:
    """Entities regarded by more than ``hot_key_rows`` raw activity rows.

    Counting the raw table over-counts (copies, filtered rows), so every key
    that is hot in a feed is found; it costs one narrow pre-aggregated scan,
    done once per set of sources.
    """
    memo_key = ("hot_regarding_keys", settings.hot_key_rows)
    if memo_key not in src.memo:
        src.memo[memo_key] = find_hot_keys(
            src.activities.select(id_key("regarding_id").alias("k")), "k", settings.hot_key_rows
        )
    return src.memo[memo_key]


def eligible_contacts(src: CrmSources) -> DataFrame:
    """Contacts whose extension row names a lead source, keyed by ``_key``."""
    contacts = src.contacts.select(
        id_key("contact_id").alias(KEY), "full_name", "owner_id", "account_id", F.col("description").alias("contact_desc")
    )
    ext = src.contact_ext.where(F.col("lead_source_id").isNotNull()).select(
        id_key("contact_id").alias(KEY), "lead_source_id"
    )
    return contacts.join(ext, KEY, "inner")


def contact_entities(src: CrmSources) -> DataFrame:
    """Eligible contacts with their header lookups."""
    e = eligible_contacts(src)
    e = lookup(e, src.owners, "owner_id", "owner_id", "name", "owner_name")
    e = lookup(e, src.accounts, "account_id", "account_id", "name", "account_name")
    e = lookup(e, src.campaigns, "lead_source_id", "campaign_id", "name", "lead_source_name")
    return e.drop("owner_id", "account_id")


def eligible_opportunities(src: CrmSources) -> DataFrame:
    """Opportunities that name a campaign and have an extension row, keyed by ``_key``."""
    opps = src.opportunities.where(F.col("campaign_id").isNotNull()).select(
        id_key("opportunity_id").alias(KEY),
        "name",
        "owner_id",
        "campaign_id",
        F.col("state_code").alias("opp_state_code"),
        "customer_name",
    )
    ext = src.opportunity_ext.select(
        id_key("opportunity_id").alias(KEY), "primary_contact_id", "partner_id", "end_user_id", "inside_sales_id"
    )
    return opps.join(ext, KEY, "inner")


def opportunity_entities(src: CrmSources) -> DataFrame:
    """Eligible opportunities with their header lookups."""
    e = eligible_opportunities(src)
    e = lookup(e, src.owners, "owner_id", "owner_id", "name", "owner_name")
    e = lookup(e, src.campaigns, "campaign_id", "campaign_id", "name", "lead_source_name")
    e = lookup(e, src.contacts, "primary_contact_id", "contact_id", "full_name", "primary_contact_name")
    e = lookup(e, src.accounts, "partner_id", "account_id", "name", "partner_name")
    e = lookup(e, src.accounts, "end_user_id", "account_id", "name", "end_user_name")
    e = lookup(e, src.owners, "inside_sales_id", "owner_id", "name", "inside_sales_name")
    return e.drop("owner_id", "campaign_id", "primary_contact_id", "partner_id", "end_user_id", "inside_sales_id")


@dataclass
class Feed:
    """The activities of one kind of entity, joined as late and as narrowly as
    each job allows.

    ``eligible`` holds the entities' own columns, ``entities`` adds the names
    looked up for headers.  Jobs that only count or rank activities use ``parts``,
    ``df`` or ``keys``, which run no lookup; ``named`` has the header names.
    """

    activities: DataFrame
    eligible: DataFrame
    entities: DataFrame
    hot: dict[str, int]
    kind: str
    rows_per_task: int

    def joined(self, entities: DataFrame, activities: DataFrame | None = None) -> list[DataFrame]:
        """``activities`` (all qualifying ones if None) of ``entities``, as parts:
        cold keys, then hot keys, so per-key steps reuse the join's partitioning."""
        cold, hot_rows = split_hot(self.activities if activities is None else activities, KEY, self.hot)
        parts = [cold.join(entities, KEY, "inner")]
        if hot_rows is not None:
            parts.append(spread_join(hot_rows, entities, KEY, self.hot, self.rows_per_task, "activity_id"))
        # The cold join output is hash-partitioned on _key, so removing copies by
        # (_key, activity_id) needs no further shuffle.
        return [p.dropDuplicates([KEY, "activity_id"]) for p in parts]

    @cached_property
    def parts(self) -> list[DataFrame]:
        return self.joined(self.eligible.select(KEY, *STATUS[self.kind]))

    @property
    def df(self) -> DataFrame:
        return union_all(self.parts)

    @property
    def named(self) -> DataFrame:
        return union_all(self.joined(self.entities))

    @property
    def keys(self) -> DataFrame:
        """(``_key``, ``activity_id``, ``reportable``) of every feed row;
        opportunities are reportable when they have a status."""
        reportable = [F.col(c).isNotNull() for c in STATUS[self.kind]] or [F.lit(True)]
        return self.df.select(KEY, "activity_id", reportable[0].alias("reportable"))


# The entity's own columns that decide whether a report can hold its activities.
STATUS = {"contact": [], "opportunity": ["opp_state_code"]}


def _build(src: CrmSources, eligible: DataFrame, entities: DataFrame, kind: str, settings: ReportSettings,
           hot: dict[str, int] | None) -> Feed:
    if hot is None:
        hot = hot_regarding_keys(src, settings)
    acts = qualifying_activities(src, settings).withColumns({
        "type": decode_label("type_code", settings.type_labels, UNKNOWN_LABEL),
        "state": decode_label("state_code", settings.state_labels, UNKNOWN_LABEL),
    })
    return Feed(acts, eligible, entities, hot, kind, settings.rows_per_task)


def contact_feed_internal(src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS, hot=None) -> Feed:
    return _build(src, eligible_contacts(src), contact_entities(src), "contact", settings, hot)


def opportunity_feed_internal(src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS, hot=None) -> Feed:
    return _build(src, eligible_opportunities(src), opportunity_entities(src), "opportunity", settings, hot)


def contact_feed_columns(df: DataFrame) -> DataFrame:
    """Published columns of the contact feed."""
    return df.select(
        blank_if_null("owner_name").alias("owner"),
        clip("regarding_name", 300).alias("contact"),
        F.col(KEY).alias("contact_id"),
        F.col("account_name").alias("account"),
        F.col("lead_source_name").alias("lead_source"),
        blank_if_null("contact_desc").alias("contact_description"),
        F.col("created_on"),
        F.col("author").alias("created_by"),
        F.col("type"),
        F.col("state"),
        F.col("subject"),
        blank_if_null("description").alias("activity_description"),
    )


def opportunity_feed_columns(df: DataFrame, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Published columns of the opportunity feed."""
    return df.select(
        blank_if_null("owner_name").alias("owner"),
        clip("regarding_name", 300).alias("opportunity"),
        F.col(KEY).alias("opportunity_id"),
        decode_or_code("opp_state_code", settings.status_labels).alias("status"),
        clip(blank_if_null("customer_name"), 160).alias("invoice_customer"),
        blank_if_null("primary_contact_name").alias("primary_contact"),
        blank_if_null("partner_name").alias("opportunity_partner"),
        blank_if_null("end_user_name").alias("opportunity_end_user"),
        blank_if_null("lead_source_name").alias("lead_source"),
        blank_if_null("inside_sales_name").alias("inside_sales_support"),
        F.col("created_on"),
        F.col("author").alias("created_by"),
        F.col("type"),
        F.col("state"),
        F.col("subject"),
        F.col("description"),
    )


def contact_activity_feed(src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Qualifying activities of campaign-sourced contacts, one row per activity."""
    return contact_feed_columns(contact_feed_internal(src, settings).named)


def opportunity_activity_feed(src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Qualifying activities of campaign-sourced opportunities, one row per activity."""
    return opportunity_feed_columns(opportunity_feed_internal(src, settings).named, settings)


def register_feed(df: DataFrame, name: str) -> DataFrame:
    """Publish a feed under a name for SQL users and later jobs."""
    df.createOrReplaceTempView(name)
    return df
