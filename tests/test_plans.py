"""Physical-plan properties of the batch jobs: everything stays on the JVM, and no join pairs all rows."""

from __future__ import annotations

import pytest
from conftest import formatted_plan

from tickline.plans import performance_reports, poll_reports, storage_jobs, store_reports, topic_reports

JOBS = {
    **{n: getattr(topic_reports, n) for n in [
        "decoded_messages", "validated_records", "latest_quote_board", "reject_reason_counts", "legacy_field_usage",
        "late_tick_report", "approx_delivery_delay_quantiles", "approx_distinct_symbols_daily", "approx_top_symbols",
        "topic_partition_sizes", "topic_throughput_hourly", "producer_retry_duplicates", "redelivered_record_dedup",
        "consumer_lag", "resume_from_commits", "replayed_commit_report", "batch_audit", "reconcile_polls_topic",
        "current_quotes_all_sources", "asof_quote_lookup", "reopened_chunks"]},
    **{n: getattr(store_reports, n) for n in [
        "daily_last_quote", "price_bars", "interval_volume", "duplicate_tick_report", "quote_sanity_violations",
        "symbol_coverage", "latest_ticks", "approx_price_quantiles", "encoded_store", "chunk_skew_report"]},
    **{n: getattr(poll_reports, n) for n in [
        "drop_failed_quotes", "successful_ticks", "poll_failure_report", "poll_gap_report", "stale_quote_runs",
        "quote_snapshot", "active_watchlist", "watchlist_hygiene"]},
    **{n: getattr(performance_reports, n) for n in ["hourly_price_grid", "daily_movers", "watchlist_performance", "symbol_risk_report"]},
    "pipeline_latency": topic_reports.pipeline_latency,
    "symbol_range_scan": storage_jobs.symbol_range_scan,
}

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas",
             "CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_stays_on_jvm_without_all_pairs(spark, small_tables, name):
    plan = formatted_plan(JOBS[name](spark, small_tables))
    assert not [p for p in FORBIDDEN if p in plan]


def test_latest_ticks_limits_before_shuffle(spark, small_tables):
    plan = store_reports.latest_ticks(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_range_scan_prunes_chunks_and_pushes_filters(spark, small_tables):
    plan = formatted_plan(storage_jobs.symbol_range_scan(spark, small_tables))
    assert "PartitionFilters: [isnotnull(chunk" in plan
    assert "PushedFilters: [" in plan and "IsNotNull(time)" in plan and "In(symbol" in plan


def test_topic_scan_reads_only_needed_columns(spark, small_tables):
    plan = formatted_plan(topic_reports.latest_quote_board(spark, small_tables))
    assert "ReadSchema: struct<topic:string,value:binary>" in plan


@pytest.mark.parametrize("name", ["active_watchlist", "watchlist_hygiene", "quote_snapshot"])
def test_watchlist_jobs_never_read_notes(spark, small_tables, name):
    plan = formatted_plan(JOBS[name](spark, small_tables))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema:")]
    assert schemas and not [s for s in schemas if "note" in s]


@pytest.mark.parametrize("name", ["daily_last_quote", "price_bars", "symbol_coverage", "interval_volume", "latest_ticks"])
def test_store_reports_read_only_tick_columns(spark, small_tables, name):
    plan = formatted_plan(JOBS[name](spark, small_tables))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema:")]
    assert schemas and not [s for s in schemas if "batch_id" in s]
