"""Which watchlist symbols each polling sweep fetches.

A sweep fetches every symbol whose watchlist entry is active at the sweep's
instant.  Testing every (sweep, entry) pair would be a cross join.  Instead
each entry is spread over the UTC days it is active (clamped to the days the
sweeps cover) and joined to the sweeps on that day, then the exact activity
test is applied.  Work grows with sweeps times active symbols, which is the
size of the answer, plus entries times active days.  A symbol's entries are
first cut so that they do not overlap.  Each pair is then found once, so that
no task has to remember the pairs it made.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions.timefn import utc_date
from tickline.sources.provider import is_active


#: A day's watchlist is dealt by symbol into so many shares, each joined on its own.
DAY_SHARES = 8

#: Tasks that pair sweeps with symbols, for each core.
TASKS_PER_CORE = 4


def sweep_instants(responses: DataFrame) -> DataFrame:
    """Each sweep (poll_id) with its instant: the earliest ``observed_at`` of its responses."""
    return responses.groupBy("poll_id").agg(F.min("observed_at").alias("instant"))


def active_spans(watchlist: DataFrame) -> DataFrame:
    """When each symbol is on any list, as entries (``symbol``, ``added_at``, ``removed_at``) that do not overlap."""
    end = F.coalesce("removed_at", F.timestamp_micros(F.lit(2**63 - 1)))
    earlier = Window.partitionBy("symbol").orderBy("added_at", end).rowsBetween(Window.unboundedPreceding, -1)
    entries = watchlist.select("symbol", "added_at", "removed_at").distinct().withColumn("_covered", F.max(end).over(earlier))
    return entries.select("symbol", F.greatest("added_at", "_covered").alias("added_at"), "removed_at").where(F.col("added_at") < end)


def active_per_sweep(sweeps: DataFrame, watchlist: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Distinct (poll_id, symbol) for symbols active at each sweep's instant.

    ``first_day`` and ``last_day`` bound the UTC days of the sweeps' instants.
    Few sweeps and entries make very many pairs, so both are dealt over all
    cores, however small they are themselves.
    """
    lo, hi = F.lit(first_day), F.lit(last_day)
    start = F.greatest(utc_date("added_at"), lo)
    end = F.least(F.coalesce(utc_date("removed_at"), hi), hi)
    spread = active_spans(watchlist).select("symbol", "added_at", "removed_at", start.alias("_s"), end.alias("_e")).where(
        F.col("_s") <= F.col("_e")
    )
    share = F.pmod(F.hash("symbol"), F.lit(DAY_SHARES)).alias("_share")
    calendar = spread.select("symbol", "added_at", "removed_at", share, F.explode(F.sequence("_s", "_e")).alias("_day"))
    shares = F.explode(F.sequence(F.lit(0), F.lit(DAY_SHARES - 1))).alias("_share")
    dated = sweeps.select("poll_id", "instant", utc_date("instant").alias("_day"), shares)
    tasks = TASKS_PER_CORE * sweeps.sparkSession.sparkContext.defaultParallelism
    deal = lambda df: df.repartition(tasks, "_day", "_share")
    return deal(dated).join(deal(calendar), ["_day", "_share"]).where(is_active(F.col("instant"))).select("poll_id", "symbol")


def day_bounds(sweeps: DataFrame) -> tuple[date, date] | None:
    """First and last UTC day of the sweeps' instants (two scalars on the driver), or None."""
    row = sweeps.agg(F.min(utc_date("instant")).alias("a"), F.max(utc_date("instant")).alias("b")).first()
    if row is None or row["a"] is None:
        return None
    return row["a"], row["b"]
