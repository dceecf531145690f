"""Batch jobs over provider responses and the watchlist.

A provider response is one symbol of one sweep.  Responses logged twice
share a ``response_id`` and are identical, so they count once.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.functions.timefn import MICROS_PER_HOUR, seconds_between, utc_date
from tickline.operators.sequences import consecutive_pairs, equal_value_runs
from tickline.sources.provider import TableQuoteProvider, active_symbols
from tickline.sources.tables import read_table

#: Instant at which the live period of the sample data begins.
LIVE_START = datetime(2024, 3, 4, tzinfo=timezone.utc)
#: Instant at which the live period of the sample data ends.
LIVE_END = datetime(2024, 4, 1, tzinfo=timezone.utc)


def responses(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct provider responses."""
    return read_table(spark, tables, "quote_polls").dropDuplicates(["response_id"])


def succeeded(polls: DataFrame) -> DataFrame:
    """Responses whose fetch succeeded; measures may still be null."""
    return polls.where(F.col("error").isNull())


def quote_to_tick(polls: DataFrame) -> DataFrame:
    """Successful responses renamed to stored tick columns; values copied unchanged."""
    return succeeded(polls).select(
        "response_id",
        F.col("observed_at").alias("time"),
        "symbol",
        F.col("last_price").alias("price"),
        F.col("last_volume").alias("volume"),
        F.col("day_high").alias("high"),
        F.col("day_low").alias("low"),
        F.col("year_change").alias("change_52w"),
    )


def drop_failed_quotes(spark: SparkSession, tables: str) -> DataFrame:
    """Responses whose fetch succeeded, all columns unchanged; failures are simply absent."""
    return succeeded(responses(spark, tables))


def successful_ticks(spark: SparkSession, tables: str) -> DataFrame:
    """Successful responses as ticks with the store's column names."""
    return quote_to_tick(responses(spark, tables))


def poll_failure_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per symbol: responses, failures, failure rate and the latest failure."""
    polls = responses(spark, tables)
    failed = F.col("error").isNotNull()
    g = polls.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count(F.when(failed, F.lit(1))).alias("failures"),
        F.max(F.when(failed, F.struct("observed_at", "response_id", "error"))).alias("last"),
    )
    return g.select(
        "symbol", "polls", "failures",
        (F.col("failures") / F.col("polls")).alias("failure_rate"),
        F.col("last.observed_at").alias("last_failure_at"),
        F.col("last.error").alias("last_error"),
    )


def poll_gap_report(spark: SparkSession, tables: str, threshold: timedelta = timedelta(minutes=15)) -> DataFrame:
    """Stretches longer than ``threshold`` between consecutive successful polls of a symbol.

    ``failed_between`` counts the symbol's failed responses strictly inside
    the stretch.  Gaps are few, and they are matched to failures through
    UTC-hour buckets, so no symbol's failures are paired with all its gaps.
    """
    polls = responses(spark, tables)
    ok = succeeded(polls).select("symbol", "observed_at", "response_id")
    pairs = consecutive_pairs(ok, keys=["symbol"], time="observed_at", tiebreak="response_id")
    gaps = pairs.where(seconds_between("next_time", "observed_at") > F.lit(threshold.total_seconds())).select(
        "symbol", F.col("observed_at").alias("gap_start"), F.col("next_time").alias("gap_end")
    )
    hour = MICROS_PER_HOUR
    spread = gaps.withColumn(
        "_h", F.explode(F.sequence(F.floor(F.unix_micros("gap_start") / hour), F.floor(F.unix_micros("gap_end") / hour)))
    )
    fails = polls.where(F.col("error").isNotNull()).select(
        F.col("symbol").alias("_s"), F.col("observed_at").alias("_at"), F.floor(F.unix_micros("observed_at") / hour).alias("_fh")
    )
    inside = spread.join(
        fails,
        (spread["symbol"] == fails["_s"]) & (spread["_h"] == fails["_fh"])
        & (fails["_at"] > spread["gap_start"]) & (fails["_at"] < spread["gap_end"]),
        "left",
    )
    counted = inside.groupBy("symbol", "gap_start", "gap_end").agg(F.count("_at").alias("failed_between"))
    return counted.select(
        "symbol", "gap_start", "gap_end", seconds_between("gap_end", "gap_start").alias("gap_seconds"),
        F.col("failed_between").cast("bigint"),
    )


def stale_quote_runs(spark: SparkSession, tables: str, min_len: int = 3) -> DataFrame:
    """Runs of at least ``min_len`` consecutive successful polls of a symbol with an unchanged price."""
    ok = succeeded(responses(spark, tables)).where(F.col("last_price").isNotNull())
    runs = equal_value_runs(
        ok.select("symbol", "observed_at", "response_id", "last_price"),
        keys=["symbol"], time="observed_at", tiebreak="response_id", value="last_price",
    )
    return runs.where(F.col("length") >= F.lit(min_len)).select(
        "symbol", F.col("first_time").alias("run_start"), F.col("last_time").alias("run_end"),
        F.col("length").alias("responses"), "last_price",
    )


def quote_snapshot(spark: SparkSession, tables: str, at: datetime = LIVE_END) -> DataFrame:
    """Current quote of every symbol active on the watchlist at ``at``.

    The provider answers each symbol independently: a symbol without an
    answer gets error 'unavailable' and null measures, and the others are
    unaffected.
    """
    watchlist = read_table(spark, tables, "watchlist")
    provider = TableQuoteProvider(responses(spark, tables))
    return provider.snapshot(active_symbols(watchlist, at).select("symbol"), at)


def active_watchlist(spark: SparkSession, tables: str, at: datetime = LIVE_START) -> DataFrame:
    """Distinct symbols to poll at ``at``, the sorted lists holding them and their active entries."""
    watchlist = read_table(spark, tables, "watchlist")
    return active_symbols(watchlist, at)


def _has_issue(flag: Column, name: str) -> Column:
    return F.when(flag, F.lit(name))


def watchlist_hygiene(spark: SparkSession, tables: str) -> DataFrame:
    """Watchlist entries whose symbol text would poll the wrong thing, or that repeat an earlier entry.

    The first entry of each (list, symbol) comes from an aggregate joined
    back, not from a window, so an often repeated pair is combined map-side
    and adaptive execution can split it in the join.
    """
    wl = read_table(spark, tables, "watchlist")
    firsts = wl.groupBy(F.col("list_name").alias("_list"), F.col("symbol").alias("_symbol")).agg(
        F.min("entry_id").alias("_first_id"))
    same_pair = (F.col("list_name") == F.col("_list")) & (F.col("symbol") == F.col("_symbol"))
    flagged = wl.join(firsts, same_pair, "left")
    sym = F.col("symbol")
    issues = F.array_compact(F.array(
        _has_issue(F.coalesce(sym.rlike(r"^\s*$"), F.lit(True)), "empty"),
        _has_issue(F.coalesce(sym.rlike(r"\p{Ll}"), F.lit(False)), "lower_case"),
        _has_issue(F.coalesce(sym.rlike(r"^\s|\s$"), F.lit(False)), "padded"),
        _has_issue(F.coalesce(F.col("entry_id") > F.col("_first_id"), F.lit(False)), "repeated"),
    ))
    out = flagged.select("entry_id", "list_name", "symbol", F.array_sort(issues).alias("issues"))
    return out.where(F.size("issues") > 0)
