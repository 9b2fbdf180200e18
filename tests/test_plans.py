"""Plans of every job stay JVM-side and never gather everything in one task."""

import re

import pytest

from crmpages import jobs

# Jobs whose result is read back from a written or streamed table; their plans
# are scans of those tables and are covered by the plans of the jobs they run.
WRITTEN = {
    "activity_snapshot_clean",
    "activity_change_merge",
    "activity_change_stream_apply",
    "activity_stream_daily_counts",
    "entity_latest_activity_stream",
    "opportunity_feed_monthly_export",
    "activity_reports_run",
    "activity_version_history",
    "opportunity_report_quarantine",
    "activity_reports_refresh",
}

NAMES = sorted(
    n for n, f in vars(jobs).items()
    if callable(f) and not n.startswith("_") and getattr(f, "__module__", "") == "crmpages.jobs"
)

PYTHON_EXEC = re.compile(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF")
CARTESIAN = re.compile(r"CartesianProduct|BroadcastNestedLoopJoin")
UNPARTITIONED_WINDOW = re.compile(r"windowspecdefinition\([^,()]* (ASC|DESC) NULLS")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [n for n in NAMES if n not in WRITTEN])
def test_plan_shape(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    assert not PYTHON_EXEC.search(text), f"{name} runs Python per row"
    assert not CARTESIAN.search(text), f"{name} has a cartesian product"
    assert not UNPARTITIONED_WINDOW.search(text), f"{name} has an unpartitioned window"


def test_feed_scan_is_pruned_and_filtered(spark, sf001):
    from crmpages.plans.feeds import contact_feed_internal
    from crmpages.sources import CrmSources

    feed = contact_feed_internal(CrmSources(spark, sf001))
    text = feed.keys.groupBy("_key").count()._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in text.splitlines() if "crm_activities" in line][0]
    assert "description" not in scan and "subject" not in scan
    assert "PushedFilters: [In(type_code" in scan


@pytest.mark.parametrize("name", ["history_sizes", "slot_layout", "inactive_entities"])
def test_counting_looks_up_no_header_names(spark, sf001, name):
    for kind in ("contact", "opportunity"):
        text = plan_text(getattr(jobs, f"{kind}_{name}")(spark, sf001))
        assert "crm_campaigns" not in text and "crm_accounts" not in text


def test_report_cleans_descriptions_before_the_first_shuffle(spark, sf001):
    for kind in ("contact", "opportunity"):
        lines = plan_text(getattr(jobs, f"{kind}_activity_report")(spark, sf001)).splitlines()
        scans = [i for i, line in enumerate(lines) if "crm_activities" in line and "description" in line]
        assert scans
        for scan in scans:
            # A plan lists each step above its input: go up from the scan.
            for line in reversed(lines[:scan]):
                if "regexp_replace" in line:
                    break
                assert "Exchange hashpartitioning" not in line, f"{kind}: raw descriptions are shuffled"


@pytest.mark.parametrize("name", ["contact_slot_layout", "opportunity_slot_layout", "report_slot_violations"])
def test_slot_widths_shuffle_no_long_texts(spark, sf001, name):
    lines = plan_text(getattr(jobs, name)(spark, sf001)).splitlines()
    scans = [i for i, line in enumerate(lines) if "crm_activit" in line and "subject" in line]
    assert scans
    for scan in scans:
        # A plan lists each step above its input: go up from the scan.
        for line in reversed(lines[:scan]):
            if "length(rtrim(subject" in line:
                break
            assert "Exchange hashpartitioning" not in line, "raw subjects are shuffled"


def test_merge_shuffles_once(spark, sf001):
    from crmpages.plans.changes import merged_activities
    from crmpages.sources import CrmSources

    assert plan_text(merged_activities(CrmSources(spark, sf001))).count("Exchange hashpartitioning") == 1


def test_timeline_shuffles_activities_by_record_and_account_only(spark, sf001):
    text = plan_text(jobs.account_activity_timeline(spark, sf001))
    assert "hashpartitioning(_key" in text and "hashpartitioning(activity_id" not in text
