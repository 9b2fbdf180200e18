"""Declared schemas of the nine CRM tables.

Every id is a GUID written as text; timestamps are wall-clock times without a
zone, so they are read as ``timestamp_ntz``.
"""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


S, I, L, T = StringType(), IntegerType(), LongType(), TimestampNTZType()

OWNERS = _schema(("owner_id", S), ("name", S))
CAMPAIGNS = _schema(("campaign_id", S), ("name", S))
ACCOUNTS = _schema(("account_id", S), ("name", S))
CONTACTS = _schema(
    ("contact_id", S), ("full_name", S), ("owner_id", S), ("account_id", S), ("description", S)
)
CONTACT_EXT = _schema(("contact_id", S), ("lead_source_id", S))
OPPORTUNITIES = _schema(
    ("opportunity_id", S),
    ("name", S),
    ("owner_id", S),
    ("campaign_id", S),
    ("state_code", I),
    ("customer_name", S),
)
OPPORTUNITY_EXT = _schema(
    ("opportunity_id", S),
    ("primary_contact_id", S),
    ("partner_id", S),
    ("end_user_id", S),
    ("inside_sales_id", S),
)
ACTIVITIES = _schema(
    ("activity_id", S),
    ("regarding_id", S),
    ("regarding_name", S),
    ("owner_id", S),
    ("created_on", T),
    ("modified_on", T),
    ("version_number", L),
    ("type_code", I),
    ("state_code", I),
    ("subject", S),
    ("description", S),
)
ACTIVITY_CHANGES = _schema(
    ("activity_id", S),
    ("version_number", L),
    ("change_type", S),
    ("changed_on", T),
    ("regarding_id", S),
    ("regarding_name", S),
    ("owner_id", S),
    ("created_on", T),
    ("type_code", I),
    ("state_code", I),
    ("subject", S),
    ("description", S),
)

TABLE_SCHEMAS: dict[str, StructType] = {
    "crm_owners": OWNERS,
    "crm_campaigns": CAMPAIGNS,
    "crm_accounts": ACCOUNTS,
    "crm_contacts": CONTACTS,
    "crm_contact_ext": CONTACT_EXT,
    "crm_opportunities": OPPORTUNITIES,
    "crm_opportunity_ext": OPPORTUNITY_EXT,
    "crm_activities": ACTIVITIES,
    "crm_activity_changes": ACTIVITY_CHANGES,
}

# Columns of the current activity table (the snapshot and every merge of it).
SNAPSHOT_COLUMNS: tuple[str, ...] = tuple(ACTIVITIES.fieldNames())
