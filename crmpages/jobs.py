"""Jobs runnable by name: each takes a SparkSession and the folder that holds
the CRM tables (``<folder>/<table>.parquet``) and returns a DataFrame."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from crmpages.plans import (
    accounts,
    activities,
    analytics,
    changes,
    feeds,
    graphs,
    histories,
    intake,
    models,
    published,
    reconciliation,
    reports,
    run,
    sketches,
    validation,
    versions,
)
from crmpages.session import output_root
from crmpages.sinks.keyed import content_name
from crmpages.sinks.tables import new_run_id
from crmpages.sources import CrmSources
from crmpages.streaming import jobs as streams


def _src(spark: SparkSession, base: str) -> CrmSources:
    return CrmSources(spark, base)


def _kept(spark: SparkSession, job: str, base: str) -> str:
    """Where a job keeps its table for the tables in ``base`` between runs."""
    return f"{output_root(spark)}/{job}/{hashlib.sha256(base.rstrip('/').encode()).hexdigest()[:16]}"


def contact_activity_feed(spark: SparkSession, base: str) -> DataFrame:
    return feeds.register_feed(feeds.contact_activity_feed(_src(spark, base)), "contact_activity_feed")


def opportunity_activity_feed(spark: SparkSession, base: str) -> DataFrame:
    return feeds.register_feed(feeds.opportunity_activity_feed(_src(spark, base)), "opportunity_activity_feed")


def contact_activity_report(spark: SparkSession, base: str) -> DataFrame:
    return reports.contact_activity_report(_src(spark, base))


def opportunity_activity_report(spark: SparkSession, base: str) -> DataFrame:
    return reports.opportunity_activity_report(_src(spark, base))


def contact_report_summary(spark: SparkSession, base: str) -> DataFrame:
    return reports.contact_report_summary(_src(spark, base))


def opportunity_report_summary(spark: SparkSession, base: str) -> DataFrame:
    return reports.opportunity_report_summary(_src(spark, base))


def contact_history_sizes(spark: SparkSession, base: str) -> DataFrame:
    return histories.contact_history_sizes(_src(spark, base))


def opportunity_history_sizes(spark: SparkSession, base: str) -> DataFrame:
    return histories.opportunity_history_sizes(_src(spark, base))


def contact_slot_layout(spark: SparkSession, base: str) -> DataFrame:
    return histories.contact_slot_layout(_src(spark, base))


def opportunity_slot_layout(spark: SparkSession, base: str) -> DataFrame:
    return histories.opportunity_slot_layout(_src(spark, base))


def contact_history_rank(spark: SparkSession, base: str) -> DataFrame:
    return histories.contact_history_rank(_src(spark, base))


def contact_inactive_entities(spark: SparkSession, base: str) -> DataFrame:
    return histories.contact_inactive_entities(_src(spark, base))


def opportunity_inactive_entities(spark: SparkSession, base: str) -> DataFrame:
    return histories.opportunity_inactive_entities(_src(spark, base))


def contact_name_collisions(spark: SparkSession, base: str) -> DataFrame:
    return histories.contact_name_collisions(_src(spark, base))


def opportunity_name_collisions(spark: SparkSession, base: str) -> DataFrame:
    return histories.opportunity_name_collisions(_src(spark, base))


def tied_timestamp_entities(spark: SparkSession, base: str) -> DataFrame:
    return histories.tied_timestamp_entities(_src(spark, base))


def entity_last_activity(spark: SparkSession, base: str) -> DataFrame:
    return histories.entity_last_activity(_src(spark, base))


def contact_report_unpivot(spark: SparkSession, base: str) -> DataFrame:
    return histories.contact_report_unpivot(_src(spark, base))


# ---------------------------------------------------------------- activities


def email_body_scrub(spark: SparkSession, base: str) -> DataFrame:
    return activities.email_body_scrub(_src(spark, base))


def strip_markup_tags(spark: SparkSession, base: str) -> DataFrame:
    return activities.strip_markup_tags(_src(spark, base))


def strip_style_tokens(spark: SparkSession, base: str) -> DataFrame:
    return activities.strip_style_tokens(_src(spark, base))


def strip_brace_blocks(spark: SparkSession, base: str) -> DataFrame:
    return activities.strip_brace_blocks(_src(spark, base))


def strip_html_entities(spark: SparkSession, base: str) -> DataFrame:
    return activities.strip_html_entities(_src(spark, base))


def activity_code_labels(spark: SparkSession, base: str) -> DataFrame:
    return activities.activity_code_labels(_src(spark, base))


def activity_author_filter(spark: SparkSession, base: str) -> DataFrame:
    return activities.activity_author_filter(_src(spark, base))


def activity_sample_by_type(spark: SparkSession, base: str) -> DataFrame:
    return activities.activity_sample_by_type(_src(spark, base))


def activity_regarding_resolution(spark: SparkSession, base: str) -> DataFrame:
    return activities.activity_regarding_resolution(_src(spark, base))


def regarding_name_drift(spark: SparkSession, base: str) -> DataFrame:
    return activities.regarding_name_drift(_src(spark, base))


def owner_monthly_activity(spark: SparkSession, base: str) -> DataFrame:
    return activities.owner_monthly_activity(_src(spark, base))


def activity_hourly_profile(spark: SparkSession, base: str) -> DataFrame:
    return activities.activity_hourly_profile(_src(spark, base))


def approx_top_subject_terms(spark: SparkSession, base: str) -> DataFrame:
    return activities.approx_top_subject_terms(_src(spark, base))


def approx_authors_per_month(spark: SparkSession, base: str) -> DataFrame:
    return activities.approx_authors_per_month(_src(spark, base))


# ---------------------------------------------------------------- changes


def activity_snapshot_clean(spark: SparkSession, base: str) -> DataFrame:
    return changes.activity_snapshot_clean(_src(spark, base), _kept(spark, "snapshot", base))


def activity_change_merge(spark: SparkSession, base: str) -> DataFrame:
    return changes.activity_change_merge(_src(spark, base), _kept(spark, "merge", base))


def change_feed_stale_rows(spark: SparkSession, base: str) -> DataFrame:
    return changes.change_feed_stale_rows(_src(spark, base))


def report_change_pages(spark: SparkSession, base: str) -> DataFrame:
    return changes.report_change_pages(_src(spark, base))


def open_deal_contact_briefing(spark: SparkSession, base: str) -> DataFrame:
    """The primary contact's newest page for every open deal, from the published contact report."""
    return published.open_deal_contact_briefing(_src(spark, base), f"{output_root(spark)}/lookup")


def activity_reports_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Both published reports brought up to date with the pending changes, record by record."""
    src = _src(spark, base)
    state = content_name(src.activities.select("activity_id", "version_number"))
    return published.activity_reports_refresh(src, f"{_kept(spark, 'activity_reports_refresh', base)}/{state}")


def activity_version_history(spark: SparkSession, base: str) -> DataFrame:
    """Every known version of each activity; the history is kept between runs."""
    return versions.activity_version_history(_src(spark, base), _kept(spark, "activity_version_history", base))


# ---------------------------------------------------------------- streams


def _stream_dirs(spark: SparkSession, name: str, base: str) -> tuple[str, str]:
    """Table and progress of a stream; both stay, so that the next call goes on where this one ends."""
    folder = _kept(spark, f"streams/{name}", base)
    return f"{folder}/table", f"{folder}/checkpoint"


def activity_change_stream_apply(spark: SparkSession, base: str) -> DataFrame:
    """Seed the current table from the activity table, then apply the change
    feed as a stream until all of it is read."""
    table, ckpt = _stream_dirs(spark, "activity_change_stream_apply", base)
    applier = streams.ChangeApplier(spark, table)
    applier.seed(_src(spark, base).activities)
    streams.apply_change_stream(spark, streams.stream_table(spark, base, "crm_activity_changes"), applier, ckpt)
    return applier.current()


def activity_stream_daily_counts(spark: SparkSession, base: str) -> DataFrame:
    table, ckpt = _stream_dirs(spark, "activity_stream_daily_counts", base)
    return streams.daily_counts_stream(spark, streams.stream_table(spark, base, "crm_activities"), table, ckpt)


def entity_latest_activity_stream(spark: SparkSession, base: str) -> DataFrame:
    table, ckpt = _stream_dirs(spark, "entity_latest_activity_stream", base)
    return streams.latest_activity_stream(spark, streams.stream_table(spark, base, "crm_activities"), table, ckpt)


# ---------------------------------------------------------------- analytics


def activity_type_monthly_mix(spark: SparkSession, base: str) -> DataFrame:
    return analytics.activity_type_monthly_mix(_src(spark, base))


def top_authors_monthly(spark: SparkSession, base: str) -> DataFrame:
    return analytics.top_authors_monthly(_src(spark, base))


def stale_open_opportunities(spark: SparkSession, base: str) -> DataFrame:
    return analytics.stale_open_opportunities(_src(spark, base))


def win_rate_by_activity_volume(spark: SparkSession, base: str) -> DataFrame:
    return analytics.win_rate_by_activity_volume(_src(spark, base))


def won_lost_activity_profile(spark: SparkSession, base: str) -> DataFrame:
    return analytics.won_lost_activity_profile(_src(spark, base))


def opportunity_first_last_touch(spark: SparkSession, base: str) -> DataFrame:
    return analytics.opportunity_first_last_touch(_src(spark, base))


def owner_cross_touches(spark: SparkSession, base: str) -> DataFrame:
    return analytics.owner_cross_touches(_src(spark, base))


def inside_sales_workload(spark: SparkSession, base: str) -> DataFrame:
    return analytics.inside_sales_workload(_src(spark, base))


def primary_contact_engagement(spark: SparkSession, base: str) -> DataFrame:
    return analytics.primary_contact_engagement(_src(spark, base))


def campaign_activity_rollup(spark: SparkSession, base: str) -> DataFrame:
    return analytics.campaign_activity_rollup(_src(spark, base))


def account_activity_rollup(spark: SparkSession, base: str) -> DataFrame:
    return analytics.account_activity_rollup(_src(spark, base))


def account_activity_timeline(spark: SparkSession, base: str) -> DataFrame:
    return accounts.account_activity_timeline(_src(spark, base))


def contact_activity_gaps(spark: SparkSession, base: str) -> DataFrame:
    return analytics.contact_activity_gaps(_src(spark, base))


def activity_type_transitions(spark: SparkSession, base: str) -> DataFrame:
    return analytics.activity_type_transitions(_src(spark, base))


def contact_activity_sessions(spark: SparkSession, base: str) -> DataFrame:
    return analytics.contact_activity_sessions(_src(spark, base))


def contact_activity_rolling_30d(spark: SparkSession, base: str) -> DataFrame:
    return analytics.contact_activity_rolling_30d(_src(spark, base))


def duplicate_contact_candidates(spark: SparkSession, base: str) -> DataFrame:
    return analytics.duplicate_contact_candidates(_src(spark, base))


def opportunity_feed_monthly_export(spark: SparkSession, base: str) -> DataFrame:
    return analytics.opportunity_feed_monthly_export(_src(spark, base), _kept(spark, "export", base))


# ---------------------------------------------------------------- checks, run, sketches, graphs, models


def crm_source_validation(spark: SparkSession, base: str) -> DataFrame:
    return validation.crm_source_validation(_src(spark, base))


def activity_report_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return reconciliation.activity_report_reconciliation(_src(spark, base))


def report_slot_violations(spark: SparkSession, base: str) -> DataFrame:
    return intake.report_slot_violations(_src(spark, base))


def opportunity_report_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Opportunities that the report cannot hold, as written to the intake table."""
    return intake.opportunity_report_quarantine(_src(spark, base), _kept(spark, "opportunity_report_intake", base))


def report_column_violations(spark: SparkSession, base: str) -> DataFrame:
    return reports.report_column_violations(_src(spark, base))


def activity_reports_run(spark: SparkSession, base: str) -> DataFrame:
    """Build, validate and publish both reports under ``<output>/reports``."""
    return run.activity_reports_run(_src(spark, base), f"{output_root(spark)}/reports")


def approx_entities_per_author(spark: SparkSession, base: str) -> DataFrame:
    return sketches.approx_entities_per_author(_src(spark, base))


def approx_history_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return sketches.approx_history_quantiles(_src(spark, base))


def contact_account_components(spark: SparkSession, base: str) -> DataFrame:
    return graphs.contact_account_components(_src(spark, base))


def author_owner_pagerank(spark: SparkSession, base: str) -> DataFrame:
    return graphs.author_owner_pagerank(_src(spark, base))


def opportunity_win_model(spark: SparkSession, base: str) -> DataFrame:
    return models.opportunity_win_model(_src(spark, base), f"{output_root(spark)}/models/win/{new_run_id()}")


def contact_engagement_segments(spark: SparkSession, base: str) -> DataFrame:
    return models.contact_engagement_segments(_src(spark, base))
