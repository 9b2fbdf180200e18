import tempfile

import pytest

from crmpages.plans import analytics as an
from crmpages.sources import CrmSources
from tests.helpers import assert_same_rows, duck

CASES = [
    (an.activity_type_monthly_mix, an.ACTIVITY_TYPE_MONTHLY_MIX_SQL),
    (an.top_authors_monthly, an.TOP_AUTHORS_MONTHLY_SQL),
    (an.stale_open_opportunities, an.STALE_OPEN_OPPORTUNITIES_SQL),
    (an.win_rate_by_activity_volume, an.WIN_RATE_BY_ACTIVITY_VOLUME_SQL),
    (an.won_lost_activity_profile, an.WON_LOST_ACTIVITY_PROFILE_SQL),
    (an.opportunity_first_last_touch, an.OPPORTUNITY_FIRST_LAST_TOUCH_SQL),
    (an.owner_cross_touches, an.OWNER_CROSS_TOUCHES_SQL),
    (an.inside_sales_workload, an.INSIDE_SALES_WORKLOAD_SQL),
    (an.primary_contact_engagement, an.PRIMARY_CONTACT_ENGAGEMENT_SQL),
    (an.campaign_activity_rollup, an.CAMPAIGN_ACTIVITY_ROLLUP_SQL),
    (an.account_activity_rollup, an.ACCOUNT_ACTIVITY_ROLLUP_SQL),
    (an.contact_activity_gaps, an.CONTACT_ACTIVITY_GAPS_SQL),
    (an.activity_type_transitions, an.ACTIVITY_TYPE_TRANSITIONS_SQL),
    (an.contact_activity_sessions, an.CONTACT_ACTIVITY_SESSIONS_SQL),
    (an.contact_activity_rolling_30d, an.CONTACT_ACTIVITY_ROLLING_30D_SQL),
    (an.duplicate_contact_candidates, an.DUPLICATE_CONTACT_CANDIDATES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, folder, fn, sql, request):
    base = request.getfixturevalue(folder)
    assert_same_rows(fn(CrmSources(spark, base)), duck(base), sql)


def test_monthly_export(spark, sf001):
    root = tempfile.mkdtemp(prefix="export-")
    out = an.opportunity_feed_monthly_export(CrmSources(spark, sf001), root)
    assert_same_rows(out, duck(sf001), an.OPPORTUNITY_FEED_MONTHLY_EXPORT_SQL)
