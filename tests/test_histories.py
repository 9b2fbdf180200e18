import pytest

from crmpages.plans import histories as h
from crmpages.sources import CrmSources
from tests.helpers import assert_same_rows, duck

CASES = [
    (h.contact_history_sizes, h.CONTACT_HISTORY_SIZES_SQL),
    (h.opportunity_history_sizes, h.OPPORTUNITY_HISTORY_SIZES_SQL),
    (h.contact_slot_layout, h.CONTACT_SLOT_LAYOUT_SQL),
    (h.opportunity_slot_layout, h.OPPORTUNITY_SLOT_LAYOUT_SQL),
    (h.contact_history_rank, h.CONTACT_HISTORY_RANK_SQL),
    (h.contact_inactive_entities, h.CONTACT_INACTIVE_ENTITIES_SQL),
    (h.opportunity_inactive_entities, h.OPPORTUNITY_INACTIVE_ENTITIES_SQL),
    (h.contact_name_collisions, h.CONTACT_NAME_COLLISIONS_SQL),
    (h.opportunity_name_collisions, h.OPPORTUNITY_NAME_COLLISIONS_SQL),
    (h.tied_timestamp_entities, h.TIED_TIMESTAMP_ENTITIES_SQL),
    (h.entity_last_activity, h.ENTITY_LAST_ACTIVITY_SQL),
    (h.contact_report_unpivot, h.CONTACT_REPORT_UNPIVOT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, folder, fn, sql, request):
    base = request.getfixturevalue(folder)
    assert_same_rows(fn(CrmSources(spark, base)), duck(base), sql)
