"""As-of lookup: for each left row, the newest right tick of its key at or before its time.

Spark has no as-of join.  A plain window over each key would put all of a
hot symbol's history into one task, and a range join would pair every
left row with every earlier tick.  The lookup is split into time buckets
(one hour by default) instead:

1. Within each (key, bucket), left rows and ticks are merged in time order
   and a running ``max`` of the tick order struct gives the newest tick so
   far (ticks sort before left rows at equal times, so "at or before").
2. For a left row with no tick earlier in its bucket, the newest tick of
   any earlier bucket comes from a per-(key, bucket) summary, which holds
   one row per key and bucket and is scanned in bucket order.

Both steps partition by (key, bucket), so the join of step 2 reuses the
partitioning of step 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions.timefn import MICROS_PER_HOUR, time_bucket
from tickline.operators.latest import tick_order


def asof_latest(left: DataFrame, ticks: DataFrame, left_time: str, keys: Sequence[str] = ("symbol",),
                out: str = "tick", bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """``left`` with a struct column ``out``: the newest tick of its key with time <= ``left_time``.

    The struct holds the tick columns; it is null when there is none.
    """
    keys = list(keys)
    order = tick_order()
    tick_rows = ticks.select(*keys, F.col("time").alias("_t"), F.lit(0).alias("_k"), order.alias("_tick"))
    left_rows = left.select(
        *left.columns, F.col(left_time).alias("_t"), F.lit(1).alias("_k"),
        F.lit(None).cast(tick_rows.schema["_tick"].dataType).alias("_tick"),
    )
    merged = tick_rows.unionByName(left_rows, allowMissingColumns=True).withColumn("_d", time_bucket("_t", bucket_micros))
    w = Window.partitionBy(*keys, "_d").orderBy("_t", "_k").rowsBetween(Window.unboundedPreceding, 0)
    windowed = merged.withColumn("_same", F.max("_tick").over(w))
    same_bucket = windowed.where(F.col("_k") == 1)

    # the summary groups by the window's own partitioning, so it reads the same shuffle
    buckets = windowed.groupBy(*keys, "_d").agg(F.max("_tick").alias("_bucket_max"))
    before = Window.partitionBy(*keys).orderBy("_d").rowsBetween(Window.unboundedPreceding, -1)
    carry = buckets.withColumn("_prev", F.max("_bucket_max").over(before)).select(*keys, "_d", "_prev")

    found = same_bucket.join(carry, [*keys, "_d"], "left")
    return found.select(*left.columns, F.coalesce("_same", "_prev").alias(out))
