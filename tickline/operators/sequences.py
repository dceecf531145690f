"""Ordered scans per key without one window partition per key.

Questions such as "the next successful poll of this symbol" or "runs of
an unchanged price" need each key's rows in time order.  A window
partitioned by the key alone sends all of a hot key's history to one task.
Here the window is partitioned by (key, time bucket), one hour by default;
what crosses a bucket boundary is stitched together from per-bucket
summaries holding at most a couple of rows per key and bucket, and those
summaries are the only rows ordered per key.  A narrower bucket spreads a
hot key further at the price of larger summaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.functions.timefn import MICROS_PER_HOUR, time_bucket


def consecutive_pairs(rows: DataFrame, keys: Sequence[str], time: str, tiebreak: str,
                      bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Each row with ``next_time``: the time of the following row of its key in (time, tiebreak) order.

    The last row of a key has a null ``next_time``.
    """
    keys = list(keys)
    dated = rows.withColumn("_d", time_bucket(time, bucket_micros))
    in_bucket = Window.partitionBy(*keys, "_d").orderBy(time, tiebreak)
    with_next = dated.withColumn("_next", F.lead(time).over(in_bucket))

    firsts = dated.groupBy(*keys, "_d").agg(F.min(F.struct(time, tiebreak)).alias("_first"))
    by_bucket = Window.partitionBy(*keys).orderBy("_d")
    carry = firsts.withColumn("_carry", F.lead(F.col("_first")[time]).over(by_bucket)).select(*keys, "_d", "_carry")

    joined = with_next.join(carry, [*keys, "_d"], "left")
    return joined.withColumn("next_time", F.coalesce("_next", "_carry")).drop("_d", "_next", "_carry")


def equal_value_runs(rows: DataFrame, keys: Sequence[str], time: str, tiebreak: str, value: str,
                     bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Maximal runs of consecutive rows of a key, in (time, tiebreak) order, with an equal ``value``.

    Values compare with null-safe equality, under which NaN equals NaN.
    Returns the keys, ``first_time``, ``last_time``, ``length`` and ``value``.
    """
    keys = list(keys)
    dated = rows.withColumn("_d", time_bucket(time, bucket_micros))
    in_bucket = Window.partitionBy(*keys, "_d").orderBy(time, tiebreak)
    changed = ~F.col(value).eqNullSafe(F.lag(value).over(in_bucket))
    seg = dated.withColumn("_seg", F.sum(F.when(changed, 1).otherwise(0)).over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    segments = seg.groupBy(*keys, "_d", "_seg").agg(
        F.min(time).alias("first_time"),
        F.max(time).alias("last_time"),
        F.count(F.lit(1)).alias("length"),
        F.first(value).alias(value),
    )
    per_bucket = Window.partitionBy(*keys, "_d")
    marked = segments.withColumn("_last_seg", F.max("_seg").over(per_bucket))
    boundary = (F.col("_seg") == 1) | (F.col("_seg") == F.col("_last_seg"))

    inner = marked.where(~boundary).select(*keys, "first_time", "last_time", "length", value)

    edges = marked.where(boundary)
    along = Window.partitionBy(*keys).orderBy("_d", "_seg")
    continues = (
        (F.col("_seg") == 1)
        & (F.lag("_d").over(along) < F.col("_d"))
        & F.col(value).eqNullSafe(F.lag(value).over(along))
    )
    chained = edges.withColumn(
        "_chain", F.sum(F.when(F.coalesce(continues, F.lit(False)), 0).otherwise(1)).over(along.rowsBetween(Window.unboundedPreceding, 0))
    )
    stitched = chained.groupBy(*keys, "_chain").agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("length").alias("length"),
        F.first(value).alias(value),
    ).drop("_chain")
    return inner.unionByName(stitched)
