"""How symbols and watchlists performed, from the stored ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickline.functions.timefn import MICROS_PER_DAY, hour_start
from tickline.operators.closes import daily_changes, daily_closes, is_finite
from tickline.operators.similarity import blocks_for
from tickline.operators.similarity import similar_symbols as most_similar
from tickline.sources.tables import read_table


def hourly_prices(ticks: DataFrame) -> DataFrame:
    """A gap-free series: each symbol's price at the end of every hour from its first tick to its last.

    An hour with ticks lasts until the next one with ticks, and is repeated for
    the hours between.  Only hours with ticks are put in order, one row each.
    """
    last = F.max(F.struct("time", "price"))["price"].alias("price")
    hours = ticks.where(is_finite(F.col("price"))).groupBy("symbol", hour_start("time").alias("own_hour")).agg(last)
    following = F.lead("own_hour").over(Window.partitionBy("symbol").orderBy("own_hour"))
    hour = F.expr("INTERVAL 1 HOUR")
    until = F.coalesce(following - hour, F.col("own_hour"))
    series = hours.withColumn("until", until).withColumn("hour_start", F.explode(F.sequence("own_hour", "until", hour)))
    return series.select("symbol", "hour_start", "price", (F.col("hour_start") > F.col("own_hour")).alias("filled"))


def hourly_price_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Gap-free hourly price series per symbol, the last known price carried forward."""
    return hourly_prices(read_table(spark, tables, "tick_store"))


def movers(changes: DataFrame, k: int) -> DataFrame:
    """The ``k`` largest gains and the ``k`` largest losses of every day.

    ``k`` is a literal, so every task keeps at most ``k`` rows per day and side
    before anything is shuffled.
    """
    side = F.when(F.col("change") > 0, "gain").when(F.col("change") < 0, "loss")
    order = Window.partitionBy("day", "side").orderBy(F.abs("change").desc(), "symbol")
    ranked = changes.withColumn("side", side).where(F.col("side").isNotNull()).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= F.lit(k)).select("day", "side", "rank", "symbol", "previous_close", "close", "change")


def daily_movers(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Each day's ``k`` biggest winners and losers by change of the closing price."""
    return movers(daily_changes(read_table(spark, tables, "tick_store")), k)


def memberships(watchlist: DataFrame, days: DataFrame) -> DataFrame:
    """Distinct (list_name, symbol, day) for entries active at 00:00 UTC of a day.

    ``days`` is one row with the ``first`` and ``last`` day of interest, to which
    every entry is clamped before its days are listed.
    """
    bounds = days.first()
    if bounds is None or bounds["first"] is None:
        return watchlist.where("false").select("list_name", "symbol", F.current_date().alias("day"))
    midnight = lambda instant: F.ceil(F.unix_micros(instant) / MICROS_PER_DAY).cast("int")
    # active from the first midnight at or after it was added to the last one before it was removed
    start = F.greatest(F.date_from_unix_date(midnight("added_at")), F.lit(bounds["first"]))
    end = F.least(F.coalesce(F.date_from_unix_date(midnight("removed_at") - 1), F.lit(bounds["last"])), F.lit(bounds["last"]))
    active = watchlist.select("list_name", "symbol", start.alias("start"), end.alias("end")).where("start <= end")
    return active.select("list_name", "symbol", F.explode(F.sequence("start", "end")).alias("day")).distinct()


def watchlist_performance(spark: SparkSession, tables: str) -> DataFrame:
    """Per watchlist and day, the average price change of the symbols it held at the start of the day."""
    ticks = read_table(spark, tables, "tick_store")
    changes = daily_changes(ticks).select("symbol", "day", "change")
    days = daily_closes(ticks).agg(F.min("day").alias("first"), F.max("day").alias("last"))
    held = memberships(read_table(spark, tables, "watchlist"), days).join(changes, ["symbol", "day"])
    return held.groupBy("list_name", "day").agg(F.count(F.lit(1)).alias("members"), F.avg("change").alias("mean_change"))


def symbol_risk_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per symbol, how much its price swings from day to day and its deepest fall from a peak.

    ``volatility`` is the sample deviation of the daily changes, null for a single
    one.  ``max_drawdown`` is the lowest close as a share of the highest one up to
    then, less 1; ``peak_day`` and ``trough_day`` are null if it never fell.
    """
    so_far = Window.partitionBy("symbol").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    by_day = Window.partitionBy("symbol").orderBy("day")
    # of equal peaks the earliest counts, so its day goes in negated
    peak = F.max(F.struct("close", (-F.unix_date("day")).alias("day"))).over(so_far)
    closes = daily_closes(read_table(spark, tables, "tick_store")).withColumns(
        {"peak": peak, "change": F.col("close") / F.lag("close").over(by_day) - 1})
    fall = F.struct((F.col("close") / F.col("peak.close") - 1).alias("depth"), "day", F.date_from_unix_date(-F.col("peak.day")).alias("peak_day"))
    report = closes.groupBy("symbol").agg(
        F.count("change").alias("days"), F.stddev_samp("change").alias("volatility"), F.min(fall).alias("worst"))
    fell = lambda c: F.when(F.col("worst.depth") < 0, F.col(c))
    return report.where("days > 0").select(
        "symbol", "days", "volatility", F.col("worst.depth").alias("max_drawdown"),
        fell("worst.peak_day").alias("peak_day"), fell("worst.day").alias("trough_day"),
    )


def similar_symbols(spark: SparkSession, tables: str, k: int = 5, min_days: int = 20) -> DataFrame:
    """For each symbol, the ``k`` others whose daily price changes are most like its own."""
    ticks = read_table(spark, tables, "tick_store")
    symbols = ticks.agg(F.approx_count_distinct("symbol")).first()[0]
    return most_similar(daily_changes(ticks), k, min_days, blocks_for(symbols))
