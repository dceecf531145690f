"""Daily closing prices of symbols and how they change from day to day.

The close is found by an aggregate that combines map-side, so raw ticks are never
ordered.  Only closes, one row per symbol and day, are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions.timefn import utc_date


def is_finite(c: Column) -> Column:
    """True for a number that is neither null, NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def daily_closes(ticks: DataFrame) -> DataFrame:
    """``symbol``, ``day`` and ``close``: the price of the day's latest tick with a finite price above 0.

    The largest price wins when several ticks share that time.
    """
    priced = ticks.where(is_finite(F.col("price")) & (F.col("price") > 0))
    last = F.max(F.struct("time", "price"))["price"].alias("close")
    return priced.groupBy("symbol", utc_date("time").alias("day")).agg(last)


def daily_changes(ticks: DataFrame) -> DataFrame:
    """Closes with ``previous_close``, that of the symbol's latest earlier day with one, and ``change`` as a share of it.

    A symbol's first day has no change and no row.
    """
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("day"))
    changed = daily_closes(ticks).withColumn("previous_close", before).where(F.col("previous_close").isNotNull())
    return changed.withColumn("change", F.col("close") / F.col("previous_close") - 1)
