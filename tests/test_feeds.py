import pytest

from crmpages.plans import feeds
from crmpages.sources import CrmSources
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_contact_feed_matches_sql(spark, folder, request):
    base = request.getfixturevalue(folder)
    df = feeds.contact_activity_feed(CrmSources(spark, base))
    assert_same_rows(df, duck(base), feeds.CONTACT_ACTIVITY_FEED_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_opportunity_feed_matches_sql(spark, folder, request):
    base = request.getfixturevalue(folder)
    df = feeds.opportunity_activity_feed(CrmSources(spark, base))
    assert_same_rows(df, duck(base), feeds.OPPORTUNITY_ACTIVITY_FEED_SQL)


def test_hot_key_path_gives_same_feed(spark, sf001):
    src = CrmSources(spark, sf001)
    plain = feeds.contact_feed_internal(src, hot={}).df
    hot = feeds.hot_regarding_keys(src, feeds.DEFAULT_SETTINGS.with_(hot_key_rows=20))
    assert hot
    split = feeds.contact_feed_internal(src, hot=hot)
    assert len(split.parts) == 2
    cols = ["_key", "activity_id", "author", "type", "state"]
    assert sorted(plain.select(cols).collect()) == sorted(split.df.select(cols).collect())
