"""Build one clean tick history out of everything that was ever stored or sent."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.functions.timefn import chunk_of
from tickline.operators.messages import RECORD_KEY, with_reject_reason
from tickline.plans.store_reports import measure_violation
from tickline.schema import MEASURES, TICK_COLUMNS, TOPIC_RECORD_SCHEMA
from tickline.session import run_folder
from tickline.sinks.store import MAX_ROWS_PER_FILE, cluster_by_symbol_time
from tickline.sources.tables import read_table

_TICK = "time timestamp, symbol string, price double, volume double, high double, low double, change_52w double"
HISTORY_SCHEMA = f"{_TICK}, copies bigint, chunk date"
JUDGED_SCHEMA = f"topic string, partition int, offset bigint, {_TICK}, value binary, reason string"


def plain_symbol(symbol: Column | str) -> Column:
    """A symbol without surrounding blanks and control characters, its letters a to z in upper case."""
    bare = F.regexp_replace(symbol, r"^[\x00-\x20]+|[\x00-\x20]+\z", "")
    return F.translate(bare, ascii_lowercase, ascii_uppercase)


def judged_ticks(stored: DataFrame, records: DataFrame) -> DataFrame:
    """All stored ticks and topic records with the ``reason`` that speaks against them, or null.

    A record that landed twice counts once; stored ticks all count.  ``value`` is
    the payload of records that could not be read as a tick.
    """
    payload = F.when(F.col("reject_reason").isNotNull(), F.col("value")).alias("value")
    sent = with_reject_reason(records).select(*RECORD_KEY, *TICK_COLUMNS, payload, "reject_reason").distinct()
    ticks = sent.unionByName(stored.select(*TICK_COLUMNS), allowMissingColumns=True)
    nameless = F.when(plain_symbol("symbol") == "", F.lit("empty_symbol"))
    reason = F.coalesce("reject_reason", nameless, measure_violation())
    return ticks.select(*RECORD_KEY, *TICK_COLUMNS, "value", reason.alias("reason"))


def merged_ticks(ticks: DataFrame) -> DataFrame:
    """One row per symbol, however it was written, and time: the most complete tick, and how many ``copies`` there were."""
    missing = sum((F.col(m).isNull().cast("int") for m in MEASURES), F.lit(0))
    best = F.max(F.struct((-missing).alias("complete"), *MEASURES)).alias("best")
    merged = ticks.groupBy(plain_symbol("symbol").alias("symbol"), "time").agg(best, F.count(F.lit(1)).alias("copies"))
    return merged.select("time", "symbol", *[F.col(f"best.{m}").alias(m) for m in MEASURES], "copies", chunk_of("time").alias("chunk"))


def build_history(stored: DataFrame, records: DataFrame, folder: str) -> None:
    """Write ``history``, partitioned by chunk, and ``quarantine`` under a new folder.

    Each payload is parsed once: the judged ticks are written down first, and both
    outputs are made from them.
    """
    spark = stored.sparkSession
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    staged = run_folder(spark, "judged-ticks")
    judged_ticks(stored, records).write.parquet(staged)
    judged = spark.read.schema(JUDGED_SCHEMA).parquet(staged)
    judged.where(F.col("reason").isNotNull()).write.parquet(f"{folder}/quarantine")
    clean = cluster_by_symbol_time(merged_ticks(judged.where(F.col("reason").isNull())))
    clean.write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE).partitionBy("chunk").parquet(f"{folder}/history")


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """The clean ticks that ``build_history`` wrote."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(f"{folder}/history").select(*TICK_COLUMNS, "chunk", "copies")


def read_set_aside(spark: SparkSession, folder: str) -> DataFrame:
    """The records and ticks that ``build_history`` set aside for review, with their reason."""
    return spark.read.schema(JUDGED_SCHEMA).parquet(f"{folder}/quarantine")


def clean_tick_history(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """One clean history from the tick store and all topics, a row per symbol and time; doubtful ticks are set aside."""
    folder = folder or run_folder(spark, "clean-history")
    columns = TOPIC_RECORD_SCHEMA.fieldNames()
    records = read_table(spark, tables, "tick_topic").select(*columns).unionByName(read_table(spark, tables, "poll_topic").select(*columns))
    build_history(read_table(spark, tables, "tick_store"), records, folder)
    return read_history(spark, folder)
