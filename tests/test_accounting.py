"""Timelines of accounts, and what the reports show, leave out or cannot hold.
All ids, names and texts in the hand-built tables are made up for the tests."""

from collections import Counter

import pytest

from crmpages import jobs
from crmpages.config import DEFAULT_SETTINGS
from crmpages.operators.reshape import SLOT_FIELDS
from crmpages.plans import accounts, intake, reconciliation
from crmpages.plans.reports import CONTACT_REPORT, OPPORTUNITY_REPORT, opportunity_activity_report, summary_counts
from crmpages.sources import CrmSources
from crmpages.sources.schemas import TABLE_SCHEMAS
from tests.helpers import assert_same_rows, duck
from tests.test_edge_cases import T0, act, contact, history, sources

SQL = {
    "account_activity_timeline": accounts.ACCOUNT_ACTIVITY_TIMELINE_SQL,
    "activity_report_reconciliation": reconciliation.ACTIVITY_REPORT_RECONCILIATION_SQL,
    "opportunity_report_quarantine": intake.OPPORTUNITY_REPORT_QUARANTINE_SQL,
    "report_slot_violations": intake.REPORT_SLOT_VIOLATIONS_SQL,
}


@pytest.mark.parametrize("name", SQL)
def test_equals_sql(spark, sf01, name):
    assert_same_rows(getattr(jobs, name)(spark, sf01), duck(sf01), SQL[name])


@pytest.mark.parametrize("fn", [accounts.account_activity_timeline, reconciliation.activity_report_reconciliation,
                                intake.report_slot_violations])
def test_hot_records_and_accounts(spark, sf01, fn):
    src, hot = CrmSources(spark, sf01), DEFAULT_SETTINGS.with_(hot_key_rows=40, rows_per_task=30)
    assert Counter(fn(src, hot).collect()) == Counter(fn(src).collect())


def test_an_activity_can_concern_two_accounts(spark):
    src = sources(
        spark,
        contacts=[contact("C1", account="a1")],
        opportunity_ext=[("O1", None, "A1", "A2", None), ("O2", None, "A1", "a1", None), ("O3", None, "A9", None, None)],
        activities=[act("x1", "o1", ts=T0), act("x2", "O2", ts=T0), act("x3", "c1"), act("x4", "A1", ts=T0), act("x5", "O3")],
    )
    src.overrides["crm_accounts"] = spark.createDataFrame([("A1", "Acme"), ("A2", None)], TABLE_SCHEMAS["crm_accounts"])
    got = accounts.account_activity_timeline(src).select("account_id", "rank", "activity_id", "via").collect()
    assert sorted(map(tuple, got)) == [
        ("A1", 1, "x1", "opportunity"), ("A1", 2, "x2", "opportunity"), ("A1", 3, "x4", "account"), ("A1", 4, "x3", "contact"),
        ("A2", 1, "x1", "opportunity"),
    ]


def test_outcomes_add_up_to_both_summaries(spark, sf01):
    src = CrmSources(spark, sf01)
    outcomes = Counter(r["outcome"] for r in reconciliation.activity_report_reconciliation(src).collect())
    assert sum(outcomes.values()) == src.activities.select("activity_id").distinct().count()
    for spec in (CONTACT_REPORT, OPPORTUNITY_REPORT):
        assert outcomes[reconciliation.REPORTS[spec.kind]] == summary_counts(spec, src).activities


def test_every_opportunity_is_reported_or_held_back(spark, sf01, tmp_path):
    src = CrmSources(spark, sf01)
    held = {r["opportunity_id"] for r in intake.opportunity_report_quarantine(src, str(tmp_path)).collect()}
    reported = {r["opportunity_id"] for r in opportunity_activity_report(src).select("opportunity_id").collect()}
    eligible = {r["opportunity_id"] for r in intake.opportunity_intake(src).collect()}
    assert held and not held & reported and held | reported == eligible


def test_changes_that_lengthen_a_history_and_a_subject(spark):
    src = sources(spark, contacts=[contact("C1")], contact_ext=[("C1", "K1")], activities=history("C1", 2))
    change = lambda i, subject: (i, 5, "create", T0, "C1", "Some Name", "U1", T0, 4210, 1, subject, None)
    src.overrides["crm_activity_changes"] = spark.createDataFrame(
        [change("new", "s" * 12), change("C1-0001", "s" * 12)], TABLE_SCHEMAS["crm_activity_changes"]
    )
    rows = {r["column_name"]: tuple(r)[2:] for r in intake.report_slot_violations(src).collect() if r["report"] == "contact"}
    assert len(rows) == 18
    assert [rows[f"{i} Subject"] for i in (1, 2, 3)] == [(False, 11, 0), (False, 11, 1), (True, None, 1)]
    assert rows["3 Description"] == (True, None, 1) and rows["2 Description"] == (False, None, 0)


def test_repeated_changes_and_missing_texts(spark):
    src = sources(
        spark,
        contacts=[contact("C1")], contact_ext=[("C1", "K1")],
        opportunities=[("O1", "Deal", "U1", "K1", None, "Buyer")], opportunity_ext=[("O1", None, None, None, None)],
        activities=[act("c", "C1"), act("o", "O1"), act("o", "O1")],
    )
    change = lambda i, reg: (i, 5, "create", T0, reg, None, "U1", None, 4210, 1, None, None)
    src.overrides["crm_activity_changes"] = spark.createDataFrame(
        [change("c2", "c1"), change("c2", "c1"), change("o2", "o1"), change("o2", "o1"), change("x", None)],
        TABLE_SCHEMAS["crm_activity_changes"],
    )
    rows = {(r["report"], r["column_name"]): tuple(r)[2:] for r in intake.report_slot_violations(src).collect()}
    assert len(rows) == 24
    # The second slot is missing.  Only the contact report shows a missing description as a value, a blank one.
    over = {kind: [rows[kind, f"2 {field}"][2] for field, _ in SLOT_FIELDS] for kind in ("contact", "opportunity")}
    assert over == {"contact": [0, 1, 1, 1, 0, 1], "opportunity": [0, 1, 1, 1, 0, 0]}


@pytest.mark.parametrize("hot_key_rows", [100, 2])
def test_copies_of_activities_count_once_in_a_timeline(spark, hot_key_rows):
    rows = [act("x1", "c1", ts=T0), act("x2", "C1", subject=None), act("x3", None), act("x4", "A1", ts=T0), act("x5", "C1", ts=T0)]
    src = sources(spark, contacts=[contact("C1", account="a1")], activities=rows * 3)
    settings = DEFAULT_SETTINGS.with_(hot_key_rows=hot_key_rows, rows_per_task=2)
    got = accounts.account_activity_timeline(src, settings).select("rank", "activity_id", "via", "subject").collect()
    assert sorted(map(tuple, got)) == [(1, "x1", "contact", "s"), (2, "x4", "account", "s"), (3, "x5", "contact", "s"),
                                       (4, "x2", "contact", None)]
