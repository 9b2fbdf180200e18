"""Everything that happened with an account, newest first.

An activity concerns an account in up to three ways: it regards the account, one of
its contacts, or a deal in which the account is partner or end user.  The ways are
gathered first, one row for each record and account with the closest way, so
that the join gives each activity once for each account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmpages.config import DEFAULT_SETTINGS, UNKNOWN_LABEL, ReportSettings
from crmpages.functions.columns import decode_label, id_key
from crmpages.operators.joins import join_on_key
from crmpages.operators.ordering import newest_first, running_sum
from crmpages.operators.skew import find_hot_keys
from crmpages.plans.feeds import KEY, distinct_activities, hot_regarding_keys, qualifying_activities
from crmpages.plans.sql_common import with_feeds
from crmpages.sources.readers import CrmSources

# How an activity can concern an account, the closest way first.
VIA = ("account", "contact", "opportunity")


def account_links(src: CrmSources) -> DataFrame:
    """``_key`` of every record that belongs to a known account, ``account_id`` and the closest ``way``."""
    accounts = src.accounts.select(id_key("account_id").alias("account_id"))
    roles = F.explode(F.array(id_key("partner_id"), id_key("end_user_id")))
    links = accounts.select(F.col("account_id").alias(KEY), "account_id", F.lit(0).alias("way")).unionByName(
        src.contacts.select(id_key("contact_id").alias(KEY), id_key("account_id").alias("account_id"), F.lit(1).alias("way"))
    ).unionByName(
        src.opportunity_ext.select(id_key("opportunity_id").alias(KEY), roles.alias("account_id"), F.lit(2).alias("way"))
    )
    closest = links.where("account_id is not null").groupBy(KEY, "account_id").agg(F.min("way").alias("way"))
    return closest.join(accounts, "account_id", "left_semi")


def account_activity_timeline(src: CrmSources, settings: ReportSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row for each account and activity that concerns it, ranked newest first."""
    acts = qualifying_activities(src, settings).select(KEY, "activity_id", "created_on", "author", "type_code", "subject")
    links = account_links(src)
    found = join_on_key(acts, links, KEY, hot_regarding_keys(src, settings), spread_by="activity_id",
                        rows_per_task=settings.rows_per_task, distinct=distinct_activities)
    # An account gathers the rows of many records, so it can be hot although none of them is.
    # Copies count here: that finds every hot account, and leaves only counts to shuffle.
    sizes = acts.groupBy(KEY).agg(F.count("*").alias("n")).join(links, KEY)
    hot = find_hot_keys(sizes, "account_id", settings.hot_key_rows, F.col("n"))
    ranked = running_sum(found, "account_id", newest_first(), "rank", hot=hot, rows_per_task=settings.rows_per_task)
    return ranked.select(
        "account_id",
        F.col("rank").cast("int").alias("rank"),
        "activity_id",
        F.get(F.array(*map(F.lit, VIA)), F.col("way")).alias("via"),
        "created_on",
        F.col("author").alias("created_by"),
        decode_label("type_code", settings.type_labels, UNKNOWN_LABEL).alias("type"),
        "subject",
    )


ACCOUNT_ACTIVITY_TIMELINE_SQL = with_feeds("""
, acc AS (SELECT DISTINCT upper(account_id) AS account_id FROM crm_accounts),
t AS (
  SELECT acc.account_id, q.*,
         CASE WHEN q.k = acc.account_id THEN 'account'
              WHEN EXISTS (SELECT 1 FROM crm_contacts c WHERE upper(c.contact_id) = q.k AND upper(c.account_id) = acc.account_id)
                THEN 'contact'
              ELSE 'opportunity' END AS via
  FROM qact q JOIN (
    SELECT upper(account_id) AS k, upper(account_id) AS a FROM crm_accounts
    UNION SELECT upper(contact_id), upper(account_id) FROM crm_contacts
    UNION SELECT upper(opportunity_id), upper(partner_id) FROM crm_opportunity_ext
    UNION SELECT upper(opportunity_id), upper(end_user_id) FROM crm_opportunity_ext
  ) l ON l.k = q.k JOIN acc ON acc.account_id = l.a
)
SELECT account_id,
       CAST(row_number() OVER (PARTITION BY account_id ORDER BY created_on DESC NULLS LAST, activity_id) AS INTEGER) AS rank,
       activity_id, via, created_on, author AS created_by, type, subject
FROM t
""")
