"""Streaming queries over the quote topic, and the sinks they write to.

Every query reads with a fixed schema from the earliest offset, keeps its
progress in a checkpoint folder and writes to a sink that survives a
restart without duplicating output:

* event-time results go to Spark's file sink, whose commit log makes each
  micro-batch's files visible exactly once;
* everything else is written per micro-batch under ``batch=<id>``, replacing
  that folder if the micro-batch is replayed.  A running result writes only
  what the micro-batch changed; readers combine the changes.

Streams that must count or list each record once leave out copies delivered
before (see ``tickline.streaming.once``); no record is dropped for being late.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickline.functions.timefn import chunk_of, seconds_between, utc_date
from tickline.operators.latest import latest_per_key
from tickline.operators.messages import RECORD_KEY, with_reject_reason
from tickline.schema import MEASURES, TICK_COLUMNS
from tickline.streaming.conf import state_partitions
from tickline.streaming.once import batch_folder, once

AVAILABLE_NOW = {"availableNow": True}


def start_file_sink(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                    name: str | None = None, partitions: int | None = None) -> StreamingQuery:
    """Append a stream's rows to Parquet files at ``path``, exactly once per micro-batch."""
    w = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).outputMode("append")
    if name:
        w = w.queryName(name)
    with state_partitions(df.sparkSession, partitions):
        return w.trigger(**(trigger or AVAILABLE_NOW)).start()


def start_batch_sink(df: DataFrame, path: str, checkpoint: str, shape: Callable[[DataFrame], DataFrame] | None = None,
                     trigger: dict | None = None, name: str | None = None, partitions: int | None = None) -> StreamingQuery:
    """Write each micro-batch to its own folder under ``path``.

    With ``shape``, ``df`` is a stream of records: each is taken once, and
    ``shape`` makes the rows to write from those of a micro-batch.  Without it,
    the rows that changed in a running aggregate are written.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        (shape(batch) if shape else batch).write.mode("overwrite").parquet(batch_folder(path, batch_id))

    w = df.writeStream.outputMode("append" if shape else "update").option("checkpointLocation", checkpoint)
    w = w.foreachBatch(once(f"{checkpoint}/handled", write) if shape else write)
    if name:
        w = w.queryName(name)
    with state_partitions(df.sparkSession, partitions):
        return w.trigger(**(trigger or AVAILABLE_NOW)).start()


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Everything ``start_batch_sink`` has written, with the ``batch`` that wrote it."""
    return spark.read.parquet(path)


def latest_quotes(records: DataFrame) -> DataFrame:
    """Running latest quote per symbol: state is one ordering struct per symbol.

    A late tick replaces the state only when it is newer in the tick order.
    Repeats cannot change a maximum, so copies need no dedup state here.
    """
    checked = with_reject_reason(records).where(F.col("reject_reason").isNull())
    best = checked.groupBy("symbol").agg(F.max(F.struct("time", *MEASURES)).alias("t"))
    return best.select(*[F.col(f"t.{c}").alias(c) if c != "symbol" else F.col("symbol") for c in TICK_COLUMNS])


def newest_quotes(changes: DataFrame) -> DataFrame:
    """The latest quote per symbol from the changes that ``latest_quotes`` wrote."""
    return latest_per_key(changes.select(*TICK_COLUMNS)).select(*TICK_COLUMNS)


def record_reasons(records: DataFrame) -> DataFrame:
    """Each record's key and reject reason ('accepted' when storable)."""
    reason = F.coalesce(F.col("reject_reason"), F.lit("accepted")).alias("reason")
    return with_reject_reason(records).select(*RECORD_KEY, reason)


def reason_counts(records: DataFrame) -> DataFrame:
    """Records per topic and reason."""
    return records.groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("records"))


def late_alerts(records: DataFrame, threshold: timedelta = timedelta(hours=1)) -> DataFrame:
    """An alert for each accepted record that arrived more than ``threshold`` after its own time."""
    ticks = with_reject_reason(records).where(F.col("reject_reason").isNull())
    delay = seconds_between("timestamp", "time")
    return ticks.where(delay > F.lit(threshold.total_seconds())).select(
        "topic", "partition", "offset", "symbol", "time", F.col("timestamp").alias("arrived"),
        delay.alias("delay_seconds"), chunk_of("time").alias("chunk"),
    )


def price_bars_watermarked(records: DataFrame, width: str = "5 minutes", lateness: str = "10 minutes") -> DataFrame:
    """Event-time price bars per symbol, emitted once the watermark passes the bucket's end.

    The watermark is on the ticks' own time; ticks older than it are dropped,
    and copies of one record are dropped under the same watermark.
    """
    checked = with_reject_reason(records).where(F.col("reject_reason").isNull())
    ticks = checked.where(F.col("price").isNotNull() & ~F.isnan("price") & (F.abs("price") != F.lit(float("inf"))))
    marked = ticks.withWatermark("time", lateness).dropDuplicatesWithinWatermark(RECORD_KEY)
    bars = marked.groupBy("symbol", F.window("time", width).alias("bucket")).agg(
        F.min(F.struct("time", "price")).alias("first"),
        F.max(F.struct("time", "price")).alias("last"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.count(F.lit(1)).alias("ticks"),
    )
    return bars.select(
        "symbol", F.col("bucket.start").alias("bucket_start"), F.col("first.price").alias("open"),
        "high", "low", F.col("last.price").alias("close"), "ticks",
    )


def progress_rows(query: StreamingQuery) -> list[dict]:
    """Per micro-batch progress of a query: batch id, rows, rates, durations and offsets reached."""
    rows = []
    for p in query.recentProgress:
        sources = p.sources or []
        rows.append({
            "batch_id": int(p.batchId),
            "timestamp": p.timestamp,
            "input_rows": int(p.numInputRows),
            "input_rows_per_second": float(p.inputRowsPerSecond or 0.0),
            "processed_rows_per_second": float(p.processedRowsPerSecond or 0.0),
            "duration_ms": int((p.durationMs or {}).get("triggerExecution", 0)),
            "end_offset": str(sources[0].endOffset) if sources else None,
            "delivered_records": _observed(p, "records"),
            "rejected": _observed(p, "rejected"),
        })
    return rows


PROGRESS_SCHEMA = (
    "batch_id bigint, timestamp string, input_rows bigint, input_rows_per_second double, "
    "processed_rows_per_second double, duration_ms bigint, end_offset string, "
    "delivered_records bigint, rejected bigint"
)


def _observed(progress, field: str) -> int | None:
    metrics = (progress.observedMetrics or {}).get("ingest_counts")
    if metrics is None:
        return None
    value = metrics[field] if field in metrics else None
    return None if value is None else int(value)


def daily_close_watermarked(records: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """Each symbol's last tick per UTC day, emitted once the watermark passes the end of the day.

    State is one ordering struct per open (symbol, day); ticks older than
    the watermark are dropped as late, copies of a record under the same
    watermark.  The close, high, low and volume are those of the day's last
    tick, whose running values already cover the whole day.
    """
    checked = with_reject_reason(records).where(F.col("reject_reason").isNull())
    marked = checked.withWatermark("time", lateness).dropDuplicatesWithinWatermark(RECORD_KEY)
    days = marked.groupBy("symbol", F.window("time", "1 day").alias("d")).agg(
        F.max(F.struct("time", *MEASURES)).alias("t")
    )
    return days.select(
        "symbol", utc_date(F.col("d.start")).alias("day"), F.col("t.time").alias("last_time"),
        F.col("t.price").alias("close"), F.col("t.high").alias("high"), F.col("t.low").alias("low"),
        F.col("t.volume").alias("volume"), F.col("t.change_52w").alias("change_52w"),
    )
