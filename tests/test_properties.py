"""Properties of the paged report over generated histories (made-up data)."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crmpages.config import DEFAULT_SETTINGS
from crmpages.operators.reshape import unpivot_pages
from crmpages.plans import reports
from crmpages.sources import CrmSources
from crmpages.sources.schemas import TABLE_SCHEMAS

PAGE = 3
SETTINGS = DEFAULT_SETTINGS.with_(page_size=PAGE)
T0 = dt.datetime(2014, 1, 1)

histories = st.dictionaries(
    keys=st.sampled_from(["C1", "C2", "C3", "C4"]),
    values=st.lists(st.tuples(st.integers(0, 20), st.sampled_from([4202, 4210, 9999])), max_size=9),
    max_size=4,
)


def build(spark, hist):
    rows, k = [], 0
    for cid, acts in hist.items():
        for minutes, code in acts:
            k += 1
            ts = T0 + dt.timedelta(minutes=minutes)
            rows.append((f"A{k:03d}", cid, "Name", "U1", ts, ts, 1, code, 1, "s", "<b>d</b>"))
    data = {
        "crm_owners": [("U1", "Ann")], "crm_campaigns": [("K1", "Fair")], "crm_accounts": [],
        "crm_contacts": [(c, "Name", "U1", None, None) for c in ("C1", "C2", "C3", "C4")],
        "crm_contact_ext": [(c, "K1") for c in ("C1", "C2", "C3", "C4")],
        "crm_opportunities": [], "crm_opportunity_ext": [], "crm_activities": rows, "crm_activity_changes": [],
    }
    return CrmSources(spark, None, overrides={t: spark.createDataFrame(v, TABLE_SCHEMAS[t]) for t, v in data.items()})


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(hist=histories)
def test_report_shape(spark, hist):
    src = build(spark, hist)
    b = reports.build_report(reports.CONTACT_REPORT, src, SETTINGS)
    rows = b.report.collect()
    counts = {c: sum(1 for _, code in acts if code != 9999) for c, acts in hist.items()}
    active = {c for c, n in counts.items() if n > 0}
    # Active and backfill rows partition the eligible contacts.
    assert {r.contact_id for r in rows if r.range is not None} == active
    assert {r.contact_id for r in rows if r.range is None} == {"C1", "C2", "C3", "C4"} - active
    for c in active:
        assert sorted(r.range for r in rows if r.contact_id == c) == list(range(1, math.ceil(counts[c] / PAGE) + 1))
    flat = unpivot_pages(b.report, "contact_id", b.profile.n_slots, PAGE).collect()
    for c in active:
        mine = sorted((r for r in flat if r.contact_id == c), key=lambda r: r.rank)
        # No holes, and never newer further down the history.
        assert [r.rank for r in mine] == list(range(1, counts[c] + 1))
        times = [r.created_on for r in mine]
        assert all(a >= b for a, b in zip(times, times[1:]))
        assert all(r.description == "d" for r in mine if r.type == "E-mail")
