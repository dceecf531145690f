"""Streaming jobs over the quote topic and the provider responses.

Each job streams a table through a checkpointed Structured Streaming query
with ``trigger(availableNow=True)`` into a sink in a fresh folder under the
session's checkpoint root, waits for it to finish and returns the sink's
content as a batch DataFrame, so the result is what a restartable stream
really produced.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.operators.messages import TickValidationError
from tickline.plans.storage_jobs import publish_ticks_job, read_back_messages
from tickline.schema import TICK_TOPIC
from tickline.session import run_folder
from tickline.sinks.store import STORED_COLUMNS, ForeignCheckpointError, TickStore, ensure_tick_table
from tickline.sources.tables import read_table, table_glob
from tickline.sources.topic import subscribe
from tickline.streaming.alerts import price_alerts
from tickline.streaming.ingest import IngestOptions, read_quarantine, start_ingest
from tickline.streaming.producer import Table, start_producer, start_sweep_stream
from tickline.streaming.queries import (
    PROGRESS_SCHEMA,
    daily_close_watermarked,
    late_alerts,
    latest_quotes,
    newest_quotes,
    price_bars_watermarked,
    progress_rows,
    read_batches,
    reason_counts,
    record_reasons,
    start_batch_sink,
    start_file_sink,
)
from tickline.streaming.service import start_service
from tickline.streaming.summary import DailySummary, start_summary

RECORD_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp", "timestamp_type"]


def _topic_stream(spark: SparkSession, tables: str, topic: str | None = TICK_TOPIC) -> DataFrame:
    return subscribe(spark, table_glob(tables, "tick_topic"), topic)


def _run(query) -> None:
    query.awaitTermination()


def _cores(spark: SparkSession) -> int:
    """State partitions for these jobs: one per core the session has."""
    return spark.sparkContext.defaultParallelism


def subscribe_ticks(spark: SparkSession, tables: str, topic: str = TICK_TOPIC) -> DataFrame:
    """Stream one topic's raw records from the earliest offset, each record once, bytes untouched."""
    work = run_folder(spark, "subscribe")
    columns = ["partition", "offset", "key", "value", "timestamp"]
    _run(start_batch_sink(_topic_stream(spark, tables, topic), f"{work}/out", f"{work}/checkpoint",
                          lambda records: records.select(*columns), partitions=_cores(spark)))
    return read_batches(spark, f"{work}/out").select(*columns)


def stream_dedup_redelivered(spark: SparkSession, tables: str) -> DataFrame:
    """Stream every topic's records, dropping connector re-deliveries across micro-batches."""
    work = run_folder(spark, "stream-dedup")
    _run(start_batch_sink(_topic_stream(spark, tables, None), f"{work}/out", f"{work}/checkpoint",
                          lambda records: records, partitions=_cores(spark)))
    return read_batches(spark, f"{work}/out").select(*RECORD_COLUMNS)


def stream_latest_quotes(spark: SparkSession, tables: str) -> DataFrame:
    """Continuously maintained latest quote per symbol; what it holds after the stream."""
    work = run_folder(spark, "stream-latest")
    _run(start_batch_sink(latest_quotes(_topic_stream(spark, tables)), f"{work}/out", f"{work}/checkpoint", partitions=_cores(spark)))
    return newest_quotes(read_batches(spark, f"{work}/out"))


def stream_reject_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Running accepted and rejected record counts per topic and reason."""
    work = run_folder(spark, "stream-rejects")
    _run(start_batch_sink(record_reasons(_topic_stream(spark, tables, None)), f"{work}/out", f"{work}/checkpoint",
                          reason_counts, partitions=_cores(spark)))
    return read_batches(spark, f"{work}/out").groupBy("topic", "reason").agg(F.sum("records").alias("records"))


def stream_late_tick_alerts(spark: SparkSession, tables: str, threshold: timedelta = timedelta(hours=1)) -> DataFrame:
    """Alert once per accepted tick arriving more than ``threshold`` late, also across a restart."""
    work = run_folder(spark, "stream-late")
    for _ in range(2):
        _run(start_batch_sink(late_alerts(_topic_stream(spark, tables), threshold), f"{work}/out", f"{work}/checkpoint",
                              lambda alerts: alerts.drop("topic"), partitions=_cores(spark)))
    return read_batches(spark, f"{work}/out").drop("batch")


def stream_price_bars_watermarked(spark: SparkSession, tables: str) -> DataFrame:
    """Five-minute price bars emitted as the event-time watermark closes each bucket; late ticks dropped."""
    work = run_folder(spark, "stream-bars")
    _run(start_file_sink(price_bars_watermarked(_topic_stream(spark, tables)), f"{work}/out", f"{work}/checkpoint", partitions=_cores(spark)))
    return spark.read.parquet(f"{work}/out")


def stream_daily_close(spark: SparkSession, tables: str) -> DataFrame:
    """Daily close per symbol from the topic stream, emitted once the watermark closes each UTC day."""
    work = run_folder(spark, "stream-close")
    _run(start_file_sink(daily_close_watermarked(_topic_stream(spark, tables)), f"{work}/out", f"{work}/checkpoint", partitions=_cores(spark)))
    return spark.read.parquet(f"{work}/out")


def stream_price_alerts(spark: SparkSession, tables: str, threshold: float = 0.02) -> DataFrame:
    """Alert each time a symbol has moved by ``threshold`` since its last alert, once per alert, also across a restart."""
    work = run_folder(spark, "price-alerts")
    for _ in range(2):
        _run(start_file_sink(price_alerts(_topic_stream(spark, tables), threshold), f"{work}/out", f"{work}/checkpoint", partitions=_cores(spark)))
    return spark.read.parquet(f"{work}/out")


def refresh_daily_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Keep a stored daily price summary current as ticks stream in; the summary after the stream."""
    work = run_folder(spark, "daily-summary")
    summary = DailySummary(spark, f"{work}/summary")
    summary.build(read_table(spark, tables, "tick_store"))
    _run(start_summary(_topic_stream(spark, tables), summary, f"{work}/checkpoint", partitions=_cores(spark)))
    return summary.read()


def _store_with_history(spark: SparkSession, tables: str, purpose: str) -> tuple[TickStore, str]:
    work = run_folder(spark, purpose)
    store = ensure_tick_table(spark, f"{work}/store")
    store.write(read_table(spark, tables, "tick_store").select("time", "symbol", "price", "volume", "high", "low",
                                                                "change_52w", "batch_id"))
    return store, work


def _quarantine_opts(spark: SparkSession, work: str, **kw) -> IngestOptions:
    return IngestOptions(mode="quarantine", quarantine_path=f"{work}/quarantine", state_partitions=_cores(spark), **kw)


def ingest_ticks_to_store(spark: SparkSession, tables: str) -> DataFrame:
    """Consumer job: stream the topic into the store holding the earlier ticks, quarantining rejects."""
    store, work = _store_with_history(spark, tables, "ingest")
    _run(start_ingest(_topic_stream(spark, tables), store, f"{work}/checkpoint", _quarantine_opts(spark, work)))
    return store.read().select(*STORED_COLUMNS, "batch_id")


def ingest_quarantine_output(spark: SparkSession, tables: str) -> DataFrame:
    """The consumer's quarantine side output: every rejected record with its raw bytes and reason."""
    work = run_folder(spark, "quarantine")
    store = ensure_tick_table(spark, f"{work}/store")
    _run(start_ingest(_topic_stream(spark, tables), store, f"{work}/checkpoint", _quarantine_opts(spark, work)))
    return read_quarantine(spark, f"{work}/quarantine")


def ingest_fail_fast(spark: SparkSession, tables: str) -> DataFrame:
    """Consumer job in mode fail: a record lacking time or symbol stops the query before it writes.

    Returns the store afterwards, which still holds exactly the earlier ticks.
    """
    store, work = _store_with_history(spark, tables, "fail-fast")
    query = start_ingest(_topic_stream(spark, tables), store, f"{work}/checkpoint", IngestOptions(mode="fail", state_partitions=_cores(spark)))
    try:
        query.awaitTermination()
    except StreamingQueryException as exc:
        if TickValidationError.__name__ not in str(exc):
            raise
    return store.read().select(*STORED_COLUMNS)


class SimulatedCrash(RuntimeError):
    """Stops a consumer after a batch was written and before it was committed."""


def ingest_restart_exactly_once(spark: SparkSession, tables: str) -> DataFrame:
    """Consumer stopped after a write but before its commit, restarted on the same checkpoint."""
    store, work = _store_with_history(spark, tables, "restart")
    pending = {"crashes": 1}

    def crash_once(batch_id: int) -> None:
        if pending["crashes"]:
            pending["crashes"] -= 1
            raise SimulatedCrash(f"stopped after writing batch {batch_id}")

    first = start_ingest(_topic_stream(spark, tables), store, f"{work}/checkpoint", _quarantine_opts(spark, work, after_write=crash_once))
    try:
        first.awaitTermination()
    except StreamingQueryException as exc:
        if SimulatedCrash.__name__ not in str(exc):
            raise
    if pending["crashes"]:
        raise RuntimeError("the consumer finished without reaching the simulated crash")
    _run(start_ingest(_topic_stream(spark, tables), store, f"{work}/checkpoint", _quarantine_opts(spark, work)))
    return store.read().select(*STORED_COLUMNS)


def refuse_foreign_checkpoint(spark: SparkSession, tables: str) -> DataFrame:
    """A store bound to checkpoint A refuses a consumer started on a new checkpoint B, before writing."""
    store, work = _store_with_history(spark, tables, "foreign")
    store.bind(f"{work}/checkpoint-a")
    try:
        start_ingest(_topic_stream(spark, tables), store, f"{work}/checkpoint-b", _quarantine_opts(spark, work))
    except ForeignCheckpointError:
        return store.read().select(*STORED_COLUMNS)
    raise RuntimeError("a consumer with a foreign checkpoint was allowed to start")


def ingest_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Stream stored ticks, encoded as messages of a stand-in topic, into an empty store (mode fail)."""
    work = run_folder(spark, "ingest-stream")
    publish_ticks_job(read_table(spark, tables, "tick_store"), f"{work}/topic")
    store = ensure_tick_table(spark, f"{work}/store")
    _run(start_ingest(subscribe(spark, f"{work}/topic"), store, f"{work}/checkpoint", IngestOptions(mode="fail", state_partitions=_cores(spark))))
    return store.read().select(*STORED_COLUMNS)


def stream_consumer_progress(spark: SparkSession, tables: str) -> DataFrame:
    """Per micro-batch progress of the consumer: input rows, rates, duration and offsets reached."""
    work = run_folder(spark, "progress")
    store = ensure_tick_table(spark, f"{work}/store")
    query = start_ingest(_topic_stream(spark, tables), store, f"{work}/checkpoint", _quarantine_opts(spark, work))
    query.awaitTermination()
    return spark.createDataFrame(progress_rows(query), PROGRESS_SCHEMA)


def _polls_stream(spark: SparkSession, tables: str) -> DataFrame:
    polls = read_table(spark, tables, "quote_polls")
    return spark.readStream.schema(polls.schema).parquet(table_glob(tables, "quote_polls"))


def _table(spark: SparkSession, tables: str, name: str) -> Table:
    return lambda: read_table(spark, tables, name)


def quote_poll_stream(spark: SparkSession, tables: str) -> DataFrame:
    """One row per sweep and symbol active at the sweep's instant, with the provider's answer."""
    work = run_folder(spark, "poll-stream")
    out = f"{work}/out"

    def write_answers(answers: DataFrame, batch_id: int) -> None:
        answers.write.mode("overwrite").parquet(f"{out}/batch={batch_id:012d}")

    _run(start_sweep_stream(_polls_stream(spark, tables), _table(spark, tables, "quote_polls"),
                            _table(spark, tables, "watchlist"), f"{work}/checkpoint", write_answers,
                            partitions=_cores(spark)))
    return spark.read.parquet(out).drop("batch")


def produce_quote_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Producer job: sweep the watchlist, drop failures, publish keyed JSON ticks; the topic read back."""
    work = run_folder(spark, "producer")
    _run(start_producer(_polls_stream(spark, tables), _table(spark, tables, "quote_polls"),
                        _table(spark, tables, "watchlist"), f"{work}/topic", f"{work}/checkpoint",
                        partitions=_cores(spark)))
    return read_back_messages(spark, f"{work}/topic", TICK_TOPIC)


def poll_to_store_service(spark: SparkSession, tables: str) -> DataFrame:
    """Set up the store, run producer and consumer until the sweeps are exhausted; the final store."""
    work = run_folder(spark, "service")
    svc = start_service(
        spark, _polls_stream(spark, tables), _table(spark, tables, "quote_polls"), _table(spark, tables, "watchlist"),
        store_path=f"{work}/store", topic_path=f"{work}/topic", work=work, quarantine_path=f"{work}/quarantine",
        partitions=_cores(spark),
    )
    try:
        svc.drain()
    finally:
        svc.stop()
    return svc.store.read().select(*STORED_COLUMNS)

