"""Every job by name, for running jobs from the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickline.plans import history_jobs, performance_reports, poll_reports, recovery_jobs, storage_jobs, store_reports, stream_jobs, topic_reports

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "latest_quote_board": topic_reports.latest_quote_board,
    "decode_ticks": topic_reports.decoded_messages,
    "normalize_event_time": topic_reports.normalized_event_times,
    "conform_ticks": topic_reports.conformed_ticks,
    "validate_ticks": topic_reports.validated_records,
    "reject_reason_counts": topic_reports.reject_reason_counts,
    "legacy_field_usage": topic_reports.legacy_field_usage,
    "late_tick_report": topic_reports.late_tick_report,
    "approx_delivery_delay_quantiles": topic_reports.approx_delivery_delay_quantiles,
    "approx_distinct_symbols_daily": topic_reports.approx_distinct_symbols_daily,
    "approx_top_symbols": topic_reports.approx_top_symbols,
    "topic_partition_sizes": topic_reports.topic_partition_sizes,
    "topic_throughput_hourly": topic_reports.topic_throughput_hourly,
    "producer_retry_duplicates": topic_reports.producer_retry_duplicates,
    "redelivered_record_dedup": topic_reports.redelivered_record_dedup,
    "consumer_lag": topic_reports.consumer_lag,
    "resume_from_commits": topic_reports.resume_from_commits,
    "replayed_commit_report": topic_reports.replayed_commit_report,
    "batch_audit": topic_reports.batch_audit,
    "reconcile_polls_topic": topic_reports.reconcile_polls_topic,
    "current_quotes_all_sources": topic_reports.current_quotes_all_sources,
    "asof_quote_lookup": topic_reports.asof_quote_lookup,
    "reopened_chunks": topic_reports.reopened_chunks,
    "daily_last_quote": store_reports.daily_last_quote,
    "price_bars": store_reports.price_bars,
    "interval_volume": store_reports.interval_volume,
    "duplicate_tick_report": store_reports.duplicate_tick_report,
    "quote_sanity_violations": store_reports.quote_sanity_violations,
    "symbol_coverage": store_reports.symbol_coverage,
    "latest_ticks": store_reports.latest_ticks,
    "approx_price_quantiles": store_reports.approx_price_quantiles,
    "encode_ticks": store_reports.encoded_store,
    "chunk_skew_report": store_reports.chunk_skew_report,
    "drop_failed_quotes": poll_reports.drop_failed_quotes,
    "quote_to_tick": poll_reports.successful_ticks,
    "poll_failure_report": poll_reports.poll_failure_report,
    "poll_gap_report": poll_reports.poll_gap_report,
    "stale_quote_runs": poll_reports.stale_quote_runs,
    "quote_snapshot": poll_reports.quote_snapshot,
    "active_watchlist": poll_reports.active_watchlist,
    "watchlist_hygiene": poll_reports.watchlist_hygiene,
    "write_time_chunks": storage_jobs.write_time_chunks,
    "ensure_tick_table": storage_jobs.ensure_tick_table_job,
    "cluster_by_symbol_time": storage_jobs.cluster_by_symbol_time,
    "compact_closed_chunks": storage_jobs.compact_closed_chunks,
    "retention_drop_chunks": storage_jobs.retention_drop_chunks,
    "symbol_range_scan": storage_jobs.symbol_range_scan,
    "publish_ticks": storage_jobs.publish_ticks,
    "store_tick_replay": storage_jobs.store_tick_replay,
    "backfill_store_from_topic": storage_jobs.backfill_store_from_topic,
    "subscribe_ticks": stream_jobs.subscribe_ticks,
    "stream_dedup_redelivered": stream_jobs.stream_dedup_redelivered,
    "stream_latest_quotes": stream_jobs.stream_latest_quotes,
    "stream_reject_counts": stream_jobs.stream_reject_counts,
    "stream_late_tick_alerts": stream_jobs.stream_late_tick_alerts,
    "stream_price_bars_watermarked": stream_jobs.stream_price_bars_watermarked,
    "stream_consumer_progress": stream_jobs.stream_consumer_progress,
    "stream_daily_close": stream_jobs.stream_daily_close,
    "ingest_stream": stream_jobs.ingest_stream,
    "ingest_ticks_to_store": stream_jobs.ingest_ticks_to_store,
    "ingest_quarantine_output": stream_jobs.ingest_quarantine_output,
    "ingest_fail_fast": stream_jobs.ingest_fail_fast,
    "ingest_restart_exactly_once": stream_jobs.ingest_restart_exactly_once,
    "refuse_foreign_checkpoint": stream_jobs.refuse_foreign_checkpoint,
    "quote_poll_stream": stream_jobs.quote_poll_stream,
    "produce_quote_messages": stream_jobs.produce_quote_messages,
    "poll_to_store_service": stream_jobs.poll_to_store_service,
    "refresh_daily_summary": stream_jobs.refresh_daily_summary,
    "hourly_price_grid": performance_reports.hourly_price_grid,
    "backfill_skipped_records": recovery_jobs.backfill_skipped_records,
    "republish_lost_polls": recovery_jobs.republish_lost_polls,
    "redrive_quarantine": recovery_jobs.redrive_quarantine,
    "pipeline_latency": topic_reports.pipeline_latency,
    "watchlist_performance": performance_reports.watchlist_performance,
    "daily_movers": performance_reports.daily_movers,
    "symbol_risk_report": performance_reports.symbol_risk_report,
    "thin_old_chunks": storage_jobs.thin_old_chunks,
    "clean_tick_history": history_jobs.clean_tick_history,
    "similar_symbols": performance_reports.similar_symbols,
    "stream_price_alerts": stream_jobs.stream_price_alerts,
}
