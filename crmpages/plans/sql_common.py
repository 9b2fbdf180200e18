"""Shared SQL building blocks of the SQL restatements that check the jobs.

The text is plain SQL over the CRM tables registered under their own names
(it runs as written in DuckDB).  It restates each job's rules with joins and
conditional aggregates, independently of the DataFrame plans.
"""

from crmpages.config import ACTIVITY_STATE_LABELS, ACTIVITY_TYPE_LABELS, OPPORTUNITY_STATUS_LABELS


def _case(col: str, mapping: dict[int, str], default: str | None) -> str:
    whens = " ".join(f"WHEN {k} THEN '{v}'" for k, v in mapping.items())
    other = f"'{default}'" if default is not None else f"CAST({col} AS VARCHAR)"
    return f"CASE {col} {whens} ELSE {other} END"


TYPE_CASE = _case("a.type_code", ACTIVITY_TYPE_LABELS, "Unknown")
STATE_CASE = _case("a.state_code", ACTIVITY_STATE_LABELS, "Unknown")
STATUS_CASE = _case("o.state_code", OPPORTUNITY_STATUS_LABELS, None)
TYPE_CODES = ", ".join(str(k) for k in ACTIVITY_TYPE_LABELS)

# Distinct activities with an allowed type and author, and the two feeds with
# every internal column (k = upper-cased entity id).
FEED_CTES = f"""
act AS (SELECT DISTINCT * FROM crm_activities),
author AS (
  SELECT upper(owner_id) AS author_key, name AS author FROM crm_owners
  WHERE name IS NOT NULL
    AND NOT starts_with(lower(name), 'crm router')
    AND NOT starts_with(lower(name), 'excluded user')
),
qact AS (
  SELECT a.*, upper(a.regarding_id) AS k, w.author,
         {TYPE_CASE} AS type, {STATE_CASE} AS state
  FROM act a JOIN author w ON w.author_key = upper(a.owner_id)
  WHERE a.type_code IN ({TYPE_CODES})
),
contact_ent AS (
  SELECT upper(c.contact_id) AS k, c.full_name, c.description AS contact_desc,
         ow.name AS owner_name, ac.name AS account_name, g.name AS lead_source_name,
         x.lead_source_id, c.account_id
  FROM crm_contacts c
  JOIN crm_contact_ext x ON upper(x.contact_id) = upper(c.contact_id) AND x.lead_source_id IS NOT NULL
  LEFT JOIN crm_owners ow ON upper(ow.owner_id) = upper(c.owner_id)
  LEFT JOIN crm_accounts ac ON upper(ac.account_id) = upper(c.account_id)
  LEFT JOIN crm_campaigns g ON upper(g.campaign_id) = upper(x.lead_source_id)
),
cfeed AS (
  SELECT q.*, e.full_name, e.contact_desc, e.owner_name, e.account_name, e.lead_source_name
  FROM qact q JOIN contact_ent e ON e.k = q.k
),
opp_ent AS (
  SELECT upper(o.opportunity_id) AS k, o.name, o.state_code AS opp_state_code, o.customer_name,
         {STATUS_CASE} AS status, o.campaign_id, x.inside_sales_id, x.primary_contact_id,
         ow.name AS owner_name, g.name AS lead_source_name, pc.full_name AS primary_contact_name,
         pa.name AS partner_name, eu.name AS end_user_name, isu.name AS inside_sales_name
  FROM crm_opportunities o
  JOIN crm_opportunity_ext x ON upper(x.opportunity_id) = upper(o.opportunity_id)
  LEFT JOIN crm_owners ow ON upper(ow.owner_id) = upper(o.owner_id)
  LEFT JOIN crm_campaigns g ON upper(g.campaign_id) = upper(o.campaign_id)
  LEFT JOIN crm_contacts pc ON upper(pc.contact_id) = upper(x.primary_contact_id)
  LEFT JOIN crm_accounts pa ON upper(pa.account_id) = upper(x.partner_id)
  LEFT JOIN crm_accounts eu ON upper(eu.account_id) = upper(x.end_user_id)
  LEFT JOIN crm_owners isu ON upper(isu.owner_id) = upper(x.inside_sales_id)
  WHERE o.campaign_id IS NOT NULL
),
ofeed AS (
  SELECT q.*, e.name, e.opp_state_code, e.customer_name, e.status, e.owner_name, e.lead_source_name,
         e.primary_contact_name, e.partner_name, e.end_user_name, e.inside_sales_name
  FROM qact q JOIN opp_ent e ON e.k = q.k
)
"""

# The published feed columns over cfeed / ofeed.
CONTACT_FEED_SELECT = """
  coalesce(owner_name, '') AS owner, substr(regarding_name, 1, 300) AS contact, k AS contact_id,
  account_name AS account, lead_source_name AS lead_source,
  coalesce(contact_desc, '') AS contact_description, created_on, author AS created_by,
  type, state, subject, coalesce(description, '') AS activity_description
"""

OPPORTUNITY_FEED_SELECT = """
  coalesce(owner_name, '') AS owner, substr(regarding_name, 1, 300) AS opportunity, k AS opportunity_id,
  status, substr(coalesce(customer_name, ''), 1, 160) AS invoice_customer,
  coalesce(primary_contact_name, '') AS primary_contact, coalesce(partner_name, '') AS opportunity_partner,
  coalesce(end_user_name, '') AS opportunity_end_user, coalesce(lead_source_name, '') AS lead_source,
  coalesce(inside_sales_name, '') AS inside_sales_support, created_on, author AS created_by,
  type, state, subject, description
"""


# The e-mail scrub steps as SQL templates over {x}.
TAG_SQL = "regexp_replace({x}, '<[^>]*>', '', 'g')"
TOKENS_SQL = (
    r"regexp_replace(regexp_replace(regexp_replace(regexp_replace({x}, 'v\\:\*', '', 'gi'), 'o\\:\*', '', 'gi'),"
    r" 'w\\:\*', '', 'gi'), '\.shape', '', 'gi')"
)
BRACE_SQL = r"regexp_replace({x}, '\{{[^}}]*\}}', '', 'g')"
ENTITY_SQL = "regexp_replace({x}, '&(#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*);', '', 'g')"
def scrub_sql(x: str) -> str:
    """The four e-mail scrub steps in report order, applied to the SQL expression ``x``."""
    return ENTITY_SQL.format(x=BRACE_SQL.format(x=TOKENS_SQL.format(x=TAG_SQL.format(x=x))))


def with_feeds(body: str) -> str:
    """A statement over the feed CTEs."""
    return f"WITH {FEED_CTES}\n{body}"
