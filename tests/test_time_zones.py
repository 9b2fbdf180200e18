"""Wall-clock results do not depend on the session time zone."""

import pytest

from crmpages.plans import analytics as an
from crmpages.plans import histories as h
from crmpages.sources import CrmSources
from tests.helpers import assert_same_rows, duck

CASES = [
    (h.entity_last_activity, h.ENTITY_LAST_ACTIVITY_SQL),
    (an.stale_open_opportunities, an.STALE_OPEN_OPPORTUNITIES_SQL),
    (h.contact_report_unpivot, h.CONTACT_REPORT_UNPIVOT_SQL),
    (an.contact_activity_rolling_30d, an.CONTACT_ACTIVITY_ROLLING_30D_SQL),
    (an.activity_type_monthly_mix, an.ACTIVITY_TYPE_MONTHLY_MIX_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_same_result_in_another_zone(spark, sf001, fn, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same_rows(fn(CrmSources(spark, sf001)), duck(sf001), sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
