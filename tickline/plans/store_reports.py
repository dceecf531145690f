"""Batch reports over stored ticks.

The tick store is a bag: identical rows stored twice stay twice, and every
report here keeps repeats unless it says otherwise.  Per-symbol results
come from aggregates that combine map-side (``max``/``min`` of ordering
structs, counts, sketches), so one symbol holding a large share of ticks
does not land in a single task.  Where rows must be compared in time
order, the order is taken over small per-bucket summaries rather than over
raw ticks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickline.functions.codec import encode_value
from tickline.functions.timefn import chunk_of, floor_instant, hour_start, utc_date
from tickline.operators.closes import is_finite
from tickline.operators.latest import newest_n, tick_order
from tickline.schema import MEASURES, TICK_COLUMNS
from tickline.sources.tables import read_table


def _store(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "tick_store")


def daily_last(ticks: DataFrame) -> DataFrame:
    """The last tick per symbol and UTC day; its running values close the day."""
    g = ticks.groupBy("symbol", utc_date("time").alias("day")).agg(F.max(tick_order()).alias("t"))
    return g.select(
        "symbol", "day",
        F.col("t.time").alias("last_time"),
        F.col("t.price").alias("close"),
        F.col("t.high").alias("high"),
        F.col("t.low").alias("low"),
        F.col("t.volume").alias("volume"),
        F.col("t.change_52w").alias("change_52w"),
    )


def daily_last_quote(spark: SparkSession, tables: str) -> DataFrame:
    """Per symbol and UTC day, the last stored tick with its close, high, low and volume."""
    return daily_last(_store(spark, tables))


def price_bars_of(ticks: DataFrame, width_seconds: int = 300) -> DataFrame:
    """Open, high, low, close and tick count of the price per symbol and fixed bucket."""
    priced = ticks.where(is_finite(F.col("price")))
    bucket = floor_instant("time", width_seconds * 1_000_000).alias("bucket_start")
    g = priced.groupBy("symbol", bucket).agg(
        F.min(F.struct("time", "price")).alias("first"),
        F.max(F.struct("time", "price")).alias("last"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.count(F.lit(1)).alias("ticks"),
    )
    return g.select(
        "symbol", "bucket_start",
        F.col("first.price").alias("open"), "high", "low", F.col("last.price").alias("close"), "ticks",
    )


def price_bars(spark: SparkSession, tables: str, width_seconds: int = 300) -> DataFrame:
    """Price bars of stored ticks, ``width_seconds`` wide, aligned to the epoch."""
    return price_bars_of(_store(spark, tables), width_seconds)


def interval_volume(spark: SparkSession, tables: str) -> DataFrame:
    """Volume traded per symbol and UTC hour, from the running day volume of each tick.

    The hour's closing running volume minus that of the latest earlier hour
    of the same symbol and day (0 when none).  The window runs over one row
    per symbol and hour, never over raw ticks.  Not clamped: a negative value
    shows out-of-order data.
    """
    ticks = _store(spark, tables).where(is_finite(F.col("volume")))
    hourly = ticks.groupBy("symbol", hour_start("time").alias("hour_start")).agg(
        F.max(F.struct("time", "volume")).alias("last")
    ).select("symbol", "hour_start", F.col("last.volume").alias("end_volume"))
    w = Window.partitionBy("symbol", utc_date("hour_start")).orderBy("hour_start")
    prev = F.lag("end_volume").over(w)
    return hourly.withColumn("traded", F.col("end_volume") - F.coalesce(prev, F.lit(0.0)))


def duplicate_tick_report(spark: SparkSession, tables: str) -> DataFrame:
    """Stored ticks sharing symbol and time: how many rows and how many distinct versions."""
    ticks = _store(spark, tables)
    g = ticks.groupBy("symbol", "time").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*MEASURES)).alias("versions"),
    )
    return g.where(F.col("rows") > 1)


def measure_violation() -> Column:
    """The first rule that a tick's measures break, or null.  Nulls never break a rule."""
    price, volume, high, low = (F.col(m) for m in ["price", "volume", "high", "low"])
    non_finite = F.lit(False)
    for m in MEASURES:
        non_finite = non_finite | F.coalesce(F.isnan(m) | (F.abs(m) == F.lit(float("inf"))), F.lit(False))
    return (
        F.when(non_finite, F.lit("non_finite"))
        .when(F.coalesce(price < 0, F.lit(False)) | F.coalesce(volume < 0, F.lit(False)), F.lit("negative"))
        .when(F.coalesce(high < low, F.lit(False)), F.lit("high_below_low"))
        .when(price.isNotNull() & high.isNotNull() & low.isNotNull() & ((price < low) | (price > high)), F.lit("price_outside_range"))
    )


def sanity_violation() -> Column:
    """The first rule a tick breaks, or null: it lacks a symbol, or its measures break one."""
    return F.when(F.col("symbol").rlike(r"^\s*$"), F.lit("empty_symbol")).otherwise(measure_violation())


def quote_sanity_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Stored ticks whose values cannot describe a real quote; nothing is removed."""
    ticks = _store(spark, tables).select(*TICK_COLUMNS)
    return ticks.withColumn("violation", sanity_violation()).where(F.col("violation").isNotNull())


def symbol_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Per symbol: ticks, first and last time, distinct UTC days and priced ticks."""
    ticks = _store(spark, tables)
    return ticks.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.count_distinct(utc_date("time")).alias("days"),
        F.count(F.when(is_finite(F.col("price")), F.lit(1))).alias("priced"),
    )


def latest_ticks(spark: SparkSession, tables: str, n: int = 3) -> DataFrame:
    """The ``n`` newest stored ticks per symbol, ranked from 1."""
    ticks = _store(spark, tables).select(*TICK_COLUMNS)
    return newest_n(ticks, n).withColumn("rank", F.col("rank").cast("int"))


def approx_price_quantiles(spark: SparkSession, tables: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of the stored price per symbol and UTC day."""
    priced = _store(spark, tables).where(is_finite(F.col("price")))
    qs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    g = priced.groupBy("symbol", utc_date("time").alias("day")).agg(
        F.percentile_approx("price", qs, accuracy).alias("p")
    )
    return g.select("symbol", "day", F.col("p")[0].alias("p25"), F.col("p")[1].alias("p50"), F.col("p")[2].alias("p75"))


def encode_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks as messages: ``key`` is the symbol's UTF-8 bytes, ``value`` the JSON payload."""
    value = encode_value(*[F.col(c) for c in TICK_COLUMNS])
    return ticks.select("symbol", "time", F.col("symbol").cast("binary").alias("key"), value.alias("value"))


def encoded_store(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored tick encoded as a keyed JSON message; repeated rows give repeated messages."""
    return encode_ticks(_store(spark, tables))


def top_symbols(ticks: DataFrame, k: int) -> list[str]:
    """The ``k`` symbols with the most ticks (ties by symbol text); a bounded list on the driver."""
    rows = ticks.groupBy("symbol").count().orderBy(F.col("count").desc(), "symbol").limit(k).collect()
    return [r["symbol"] for r in rows]


def chunk_skew_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per storage chunk of the stored ticks: rows, distinct symbols, the hottest symbol and its share.

    A symbol holding a large share of a chunk makes that chunk's writes and
    scans lean on few tasks; this report finds such chunks.  Counts per
    (chunk, symbol) combine map-side, so the hot symbol costs no more than
    any other.
    """
    per_symbol = _store(spark, tables).groupBy(chunk_of("time").alias("chunk"), "symbol").agg(F.count(F.lit(1)).alias("n"))
    g = per_symbol.groupBy("chunk").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("symbols"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("symbol"))).alias("top"),
    )
    return g.select(
        "chunk", F.col("rows").cast("bigint").alias("rows"), F.col("symbols").cast("bigint").alias("symbols"),
        F.col("top.symbol").alias("top_symbol"), (-F.col("top.neg") / F.col("rows")).alias("top_share"),
    )
