"""Jobs that write, maintain and read the chunked tick store and message topics.

Each job works in a fresh folder under the session's checkpoint root (see
``tickline.session``): it builds what it needs from the given tables with
Spark, runs the store or topic operation, and returns the result read back
from storage, so what is checked is what was really written.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickline.operators.messages import accepted_ticks, conform_ticks, decode_ticks
from tickline.plans.store_reports import encode_ticks, top_symbols
from tickline.schema import TICK_COLUMNS, TICK_TOPIC
from tickline.session import run_folder
from tickline.sinks.store import STORED_COLUMNS, TickStore, ensure_tick_table
from tickline.sinks.topic import publish
from tickline.sources.tables import read_table
from tickline.sources.topic import read_topic


def _store_of_table(spark: SparkSession, tables: str, purpose: str) -> TickStore:
    store = ensure_tick_table(spark, run_folder(spark, purpose))
    store.write(read_table(spark, tables, "tick_store").select(*TICK_COLUMNS, "batch_id"))
    return store


def chunk_summary(store: TickStore) -> DataFrame:
    """Rows and time bounds per stored chunk."""
    return store.read().groupBy("chunk").agg(
        F.count(F.lit(1)).alias("rows"), F.min("time").alias("min_time"), F.max("time").alias("max_time")
    )


def write_time_chunks(spark: SparkSession, tables: str) -> DataFrame:
    """Store every tick in 7-day chunks, then report rows and time bounds per chunk."""
    return chunk_summary(_store_of_table(spark, tables, "time-chunks"))


def ensure_tick_table_job(spark: SparkSession, tables: str) -> DataFrame:
    """Create the store, load the ticks, set the store up twice more; its rows must be unchanged."""
    path = run_folder(spark, "ensure-table")
    store = ensure_tick_table(spark, path)
    store.write(read_table(spark, tables, "tick_store").select(*TICK_COLUMNS))
    ensure_tick_table(spark, path)
    again = ensure_tick_table(spark, path)
    return again.read().select(*STORED_COLUMNS)


def stored_order(store: TickStore) -> DataFrame:
    """Stored rows in storage order: each row's position among rows of its chunk and symbol.

    Storage order is file name, then row position in the file; files of a
    chunk are named in the order of the range partitions that wrote them.
    A symbol's rows in one file are contiguous (files are sorted), so a
    row's position is the number of its (chunk, symbol) rows in earlier
    files plus its distance from the first such row in its own file.  The
    per-file counts are one row per (file, chunk, symbol); only they are
    ordered, so a symbol with many rows never gathers in one task.
    """
    rows = store.spark.read.parquet(store.path).where(store.visible()).select(
        "chunk", "symbol", "time",
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"),
    )
    per_file = rows.groupBy("chunk", "symbol", "_file").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    earlier = Window.partitionBy("chunk", "symbol").orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    placed = rows.join(offsets, ["chunk", "symbol", "_file"])
    pos = F.col("_before") + (F.col("_row") - F.col("_first")) + 1
    return placed.select("chunk", "symbol", "time", pos.cast("bigint").alias("pos"))


def cluster_by_symbol_time(spark: SparkSession, tables: str) -> DataFrame:
    """Store ticks clustered by symbol, newest first, within chunks; read them back in storage order."""
    return stored_order(_store_of_table(spark, tables, "clustered"))


def compact_closed_chunks(spark: SparkSession, tables: str,
                          closed_before: date = date(2024, 3, 4)) -> DataFrame:
    """Rewrite chunks closed before ``closed_before`` into sorted commits; the store's rows afterwards."""
    store = _store_of_table(spark, tables, "compact")
    store.compact(closed_before)
    return store.read().select(*STORED_COLUMNS)


def thin_old_chunks(spark: SparkSession, tables: str,
                    cutoff: datetime = datetime(2024, 1, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Keep only each symbol's last tick per hour in chunks that ended before ``cutoff``; the store's rows afterwards."""
    store = _store_of_table(spark, tables, "thinned")
    store.thin(cutoff)
    return store.read().select(*STORED_COLUMNS)


def retention_drop_chunks(spark: SparkSession, tables: str,
                          cutoff: datetime = datetime(2024, 1, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Drop whole chunks that ended before ``cutoff``; the store's rows afterwards."""
    store = _store_of_table(spark, tables, "retention")
    store.drop_chunks_before(cutoff)
    return store.read().select(*STORED_COLUMNS)


def symbol_range_scan(spark: SparkSession, tables: str, symbols: list[str] | None = None,
                      start: datetime = datetime(2024, 1, 1, tzinfo=timezone.utc),
                      end: datetime = datetime(2024, 2, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Ticks of ``symbols`` (default: the two with most ticks) in [start, end), newest first."""
    store = _store_of_table(spark, tables, "range-scan")
    wanted = symbols if symbols is not None else top_symbols(read_table(spark, tables, "tick_store"), 2)
    return store.range_scan(start, end, wanted).select(*TICK_COLUMNS)


def read_back_messages(spark: SparkSession, topic_path: str, topic: str) -> DataFrame:
    """Records of an offline topic with their key and the tick each payload decodes to."""
    recs = read_topic(spark, topic_path, topic)
    return conform_ticks(decode_ticks(recs)).select("key", *TICK_COLUMNS)


def publish_ticks_job(ticks: DataFrame, topic_path: str, topic: str = TICK_TOPIC, sequence: int | None = None) -> None:
    """Encode ticks as keyed JSON messages and append them to a topic."""
    publish(encode_ticks(ticks).select("key", "value"), topic_path, topic, sequence=sequence)


def publish_ticks(spark: SparkSession, tables: str) -> DataFrame:
    """Publish every stored tick to an empty topic and read the topic back decoded."""
    path = run_folder(spark, "publish")
    publish_ticks_job(read_table(spark, tables, "tick_store"), path)
    return read_back_messages(spark, path, TICK_TOPIC)


def store_tick_replay(spark: SparkSession, tables: str,
                      start: datetime = datetime(2024, 2, 1, tzinfo=timezone.utc),
                      end: datetime = datetime(2024, 3, 4, tzinfo=timezone.utc)) -> DataFrame:
    """Republish stored ticks of [start, end), read through chunk pruning, and read the topic back."""
    store = _store_of_table(spark, tables, "replay")
    path = run_folder(spark, "replay-topic")
    publish_ticks_job(store.range_scan(start, end, newest_first=False), path)
    return read_back_messages(spark, path, TICK_TOPIC)


def backfill_store_from_topic(spark: SparkSession, tables: str) -> DataFrame:
    """Read the whole tick topic from its earliest offset, validate it and store it in a new chunked store."""
    store = ensure_tick_table(spark, run_folder(spark, "backfill"))
    ticks = accepted_ticks(read_table(spark, tables, "tick_topic"))
    store.write(ticks.select(*TICK_COLUMNS))
    return store.read().select(*STORED_COLUMNS)

