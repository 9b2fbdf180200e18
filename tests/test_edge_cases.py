"""Hand-built tables for the report rules.  All names, ids and texts below are
made up for the tests."""

import datetime as dt

import pytest

from crmpages.plans import feeds, histories, reports
from crmpages.sources import CrmSources
from crmpages.sources.schemas import TABLE_SCHEMAS

T0 = dt.datetime(2014, 3, 1, 10, 15, 0)

OWNERS = [
    ("U1", "Ann Author"),
    ("U2", "crm router 01"),
    ("U3", "My CRM Router"),
    ("U4", "Service Account 2"),
    ("U5", None),
    ("U6", "excluded user (archived)"),
]
CAMPAIGNS = [("K1", "Spring Fair")]
ACCOUNTS = [("A1", "Acme")]


def act(i, reg, name="Some Name", owner="U1", ts=None, type_code=4210, state=1, subject="s", desc="d"):
    return (i, reg, name, owner, ts, ts, 1, type_code, state, subject, desc)


def sources(spark, contacts=(), contact_ext=(), opportunities=(), opportunity_ext=(), activities=()):
    data = {
        "crm_owners": OWNERS,
        "crm_campaigns": CAMPAIGNS,
        "crm_accounts": ACCOUNTS,
        "crm_contacts": list(contacts),
        "crm_contact_ext": list(contact_ext),
        "crm_opportunities": list(opportunities),
        "crm_opportunity_ext": list(opportunity_ext),
        "crm_activities": list(activities),
        "crm_activity_changes": [],
    }
    return CrmSources(spark, None, overrides={k: spark.createDataFrame(v, TABLE_SCHEMAS[k]) for k, v in data.items()})


def contact(i, name="Some Name", owner="U1", account="A1", desc="  note "):
    return (i, name, owner, account, desc)


def history(cid, n, start=0):
    return [act(f"{cid}-{k:04d}", cid, ts=T0 + dt.timedelta(minutes=k)) for k in range(start, start + n)]


def test_page_edges(spark):
    sizes = {"C1": 1, "C49": 49, "C50": 50, "C51": 51, "C100": 100, "C101": 101}
    src = sources(
        spark,
        contacts=[contact(c) for c in sizes],
        contact_ext=[(c, "K1") for c in sizes],
        activities=[a for c, n in sizes.items() for a in history(c, n)],
    )
    report = reports.build_report(reports.CONTACT_REPORT, src).report
    rows = {}
    for r in report.collect():
        rows.setdefault(r.contact_id, []).append(r.range)
    assert {c: sorted(v) for c, v in rows.items()} == {
        "C1": [1], "C49": [1], "C50": [1], "C51": [1, 2], "C100": [1, 2], "C101": [1, 2, 3]}
    rank = {r.activity_id: (r.rank, r.range, r.slot) for r in histories.contact_history_rank(src).collect()}
    # Newest first: the activity with offset k has rank n - k.
    assert rank["C51-0001"] == (50, 1, 50)
    assert rank["C51-0000"] == (51, 2, 1)
    assert len(report.columns) == 7 + 6 * 50


def test_narrow_report_and_empty_subject(spark):
    src = sources(
        spark,
        contacts=[contact("C1"), contact("C2")],
        contact_ext=[("C1", "K1"), ("C2", "K1")],
        activities=[act("a1", "C1", ts=T0, subject=None), act("b1", "C2", ts=T0), act("b2", "C2", ts=T0)],
    )
    report = reports.build_report(reports.CONTACT_REPORT, src).report
    assert len(report.columns) == 7 + 6 * 2
    c1 = report.where("contact_id = 'C1'").first()
    assert c1["1 Subject"] == "" and c1["2 Subject"] is None and c1["2 Created On"] is None

    opp = sources(
        spark,
        opportunities=[("O1", "Deal", "U1", "K1", 0, "Buyer")],
        opportunity_ext=[("O1", None, None, None, None)],
        activities=[act(f"o{k}", "O1", ts=T0 + dt.timedelta(hours=k)) for k in range(3)],
    )
    assert len(reports.build_report(reports.OPPORTUNITY_REPORT, opp).report.columns) == 11 + 6 * 3


def test_seconds_and_ties(spark):
    src = sources(
        spark,
        contacts=[contact("C1"), contact("C2")],
        contact_ext=[("C1", "K1"), ("C2", "K1")],
        activities=[
            act("x", "C1", ts=dt.datetime(2014, 1, 1, 10, 15, 1), subject="early"),
            act("y", "C1", ts=dt.datetime(2014, 1, 1, 10, 15, 59), subject="late"),
            act("b", "C2", ts=T0, subject="second"),
            act("a", "C2", ts=T0, subject="first"),
        ],
    )
    report = {r.contact_id: r for r in reports.build_report(reports.CONTACT_REPORT, src).report.collect()}
    assert report["C1"]["1 Subject"] == "late" and report["C1"]["2 Subject"] == "early"
    assert report["C1"]["1 Created On"] == report["C1"]["2 Created On"] == dt.datetime(2014, 1, 1, 10, 15)
    assert report["C2"]["1 Subject"] == "first"


def test_author_rules_and_alias(spark):
    src = sources(
        spark,
        contacts=[contact("C1")],
        contact_ext=[("C1", "K1")],
        activities=[
            act("n", "C1", owner=None, ts=T0),
            act("d", "C1", owner="U99", ts=T0),
            act("z", "C1", owner="U5", ts=T0),
            act("r", "C1", owner="U2", ts=T0),
            act("e", "C1", owner="U6", ts=T0),
            act("m", "C1", owner="U3", ts=T0 + dt.timedelta(minutes=1)),
            act("s", "C1", owner="U4", ts=T0 + dt.timedelta(minutes=2)),
        ],
    )
    feed = feeds.contact_activity_feed(src).collect()
    assert sorted(r.created_by for r in feed) == ["My CRM Router", "Service Account 2"]
    row = reports.build_report(reports.CONTACT_REPORT, src).report.first()
    assert row["1 Created By"] == "System 2" and row["2 Created By"] == "My CRM Router"


def test_backfill_eligibility_and_dangling_campaign(spark):
    src = sources(
        spark,
        contacts=[contact("C1", "Filtered"), contact("C2", "No Campaign"), contact("C3", "No Ext"),
                  contact("C4", "Dangling", desc="  keep  ")],
        contact_ext=[("C1", "K1"), ("C2", None), ("C4", "K404")],
        activities=[act("f", "C1", ts=T0, type_code=9999), act("g", "C2", ts=T0), act("h", "C3", ts=T0)],
    )
    assert feeds.contact_activity_feed(src).count() == 0
    rows = {r.contact_id: r for r in reports.build_report(reports.CONTACT_REPORT, src).report.collect()}
    assert set(rows) == {"C1", "C4"}
    assert rows["C1"].range is None and len(rows["C1"]) == 7
    assert rows["C4"].lead_source is None and rows["C4"].contact_description == "  keep  "

    src2 = sources(spark, contacts=[contact("C4")], contact_ext=[("C4", "K404")],
                   activities=[act("a", "C4", ts=T0)])
    feed_row = feeds.contact_activity_feed(src2).first()
    assert feed_row.lead_source is None
    active = reports.build_report(reports.CONTACT_REPORT, src2).report.first()
    assert active.lead_source == "" and active.contact_description == "note"


def test_unmapped_codes_and_quarantine(spark):
    src = sources(
        spark,
        opportunities=[("O1", "Deal 1", "U1", "K1", 7, None), ("O2", "Deal 2", "U1", "K1", None, None),
                       ("O3", "Deal 3", "U1", "K404", 1, None)],
        opportunity_ext=[("O1", None, None, None, None), ("O2", None, None, None, None),
                         ("O3", None, None, None, None)],
        activities=[act("a", "O1", ts=T0, state=9), act("b", "O1", ts=T0, state=None), act("c", "O2", ts=T0)],
    )
    feed = feeds.opportunity_activity_feed(src).collect()
    assert sorted(r.state for r in feed if r.opportunity_id == "O1") == ["Unknown", "Unknown"]
    assert {r.opportunity_id: r.status for r in feed} == {"O1": "7", "O2": None}
    build = reports.build_report(reports.OPPORTUNITY_REPORT, src)
    rows = {r.opportunity_id: r for r in build.report.collect()}
    assert set(rows) == {"O1", "O3"}
    assert rows["O1"].status == "7" and rows["O3"].lead_source == ""
    assert [r.opportunity_id for r in build.quarantine.collect()] == ["O2"]
    violations = {(r.report, r.column_name): r.nulls for r in reports.report_column_violations(src).collect()}
    assert violations[("opportunity", "status")] == 1


def test_namesakes_and_rename(spark):
    src = sources(
        spark,
        contacts=[contact("C1", "Same"), contact("C2", "Same")],
        contact_ext=[("C1", "K1"), ("C2", "K1")],
        activities=[act("a", "C1", "Same", ts=T0), act("b", "C2", "Same", ts=T0)]
        + [act(f"r{k:03d}", "C1", "Old Name" if k < 30 else "New Name", ts=T0 + dt.timedelta(minutes=k + 1))
           for k in range(60)],
    )
    rows = {(r.contact_id, r.range): r for r in reports.build_report(reports.CONTACT_REPORT, src).report.collect()}
    assert set(rows) == {("C1", 1), ("C1", 2), ("C2", 1)}
    assert rows[("C1", 1)].contact == "New Name" and rows[("C1", 2)].contact == "Old Name"
    collisions = {(r.kind, r.value): r.distinct_count for r in histories.contact_name_collisions(src).collect()}
    assert collisions[("name", "Same")] == 2 and collisions[("id", "C1")] == 3


def test_no_activities(spark):
    src = sources(spark, contacts=[contact("C1"), contact("C2")], contact_ext=[("C1", "K1"), ("C2", "K1")])
    build = reports.build_report(reports.CONTACT_REPORT, src)
    assert build.profile.n_slots == 0 and len(build.report.columns) == 7
    assert build.report.count() == 2
    counts = reports.summary_counts(reports.CONTACT_REPORT, src)
    assert (counts.paged_rows, counts.activities, counts.longest, counts.inactive) == (0, 0, None, 2)
    assert histories.contact_slot_layout(src).count() == 0


def test_long_text_quotes_and_unicode(spark):
    long_name = "N" * 301
    src = sources(
        spark,
        contacts=[contact("C1", "O'Neil 東京")],
        contact_ext=[("C1", "K1")],
        activities=[act("a", "C1", long_name, ts=T0, subject="S" * 201),
                    act("b", "C1", "O'Neil 東京", ts=T0 + dt.timedelta(minutes=1), subject="it's 東京")],
    )
    feed = {r.subject[:1]: r for r in feeds.contact_activity_feed(src).collect()}
    assert len(feed["S"].contact) == 300
    rows = reports.build_report(reports.CONTACT_REPORT, src).report.collect()
    assert rows[0].contact == "O'Neil 東京" and rows[0]["1 Subject"] == "it's 東京"
    assert len(rows[0]["2 Subject"]) == 200


@pytest.mark.parametrize("spec", [reports.CONTACT_REPORT, reports.OPPORTUNITY_REPORT], ids=["contact", "opportunity"])
def test_input_order_does_not_matter(spark, sf001, spec):
    from pyspark.sql import functions as F

    src = CrmSources(spark, sf001)
    shuffled = src.with_table("crm_activities", src.activities.orderBy(F.rand(5)).repartition(7))
    a = sorted(map(tuple, reports.build_report(spec, src).report.collect()))
    b = sorted(map(tuple, reports.build_report(spec, shuffled).report.collect()))
    assert a == b
