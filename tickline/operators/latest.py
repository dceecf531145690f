"""Newest ticks per key.

Ticks of one symbol may share a time, so "newest" is defined by a total
order: time, then price, volume, high, low and change_52w, each descending,
nulls last and NaN above every number.  That is exactly Spark's ordering
of ``struct(time, price, volume, high, low, change_52w)`` (a null field is
smaller than any value, NaN is larger than any number), so the single
newest tick is ``max`` of that struct.  ``max`` is combined map-side before
the shuffle, so a symbol holding a large share of all ticks costs no more
than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.schema import MEASURES

_LATEST = "_latest"


def tick_order(extra: Sequence[str] = ()) -> Column:
    """Struct whose natural order is the newest-tick order (plus ``extra`` tie-breaks)."""
    return F.struct(*[F.col(c) for c in ["time", *MEASURES, *extra]])


def tick_order_desc(extra: Sequence[str] = ()) -> list[Column]:
    """Sort expressions for newest first: time and measures descending, nulls last."""
    return [F.col(c).desc_nulls_last() for c in ["time", *MEASURES, *extra]]


def latest_per_key(ticks: DataFrame, keys: Sequence[str] = ("symbol",), extra: Sequence[str] = ()) -> DataFrame:
    """The newest tick per key, with its tick columns and any ``extra`` columns.

    ``extra`` columns take part in the order after the measures, so they
    only decide between otherwise identical ticks.
    """
    keys = list(keys)
    order_cols = [c for c in ["time", *MEASURES, *extra] if c not in keys]
    best = ticks.groupBy(*keys).agg(F.max(F.struct(*[F.col(c) for c in order_cols])).alias(_LATEST))
    return best.select(*keys, *[F.col(f"{_LATEST}.{c}").alias(c) for c in order_cols])


def newest_n(ticks: DataFrame, n: int, keys: Sequence[str] = ("symbol",), rank_col: str = "rank") -> DataFrame:
    """The ``n`` newest ticks per key, ranked from 1.

    Identical ticks take consecutive ranks.  ``n`` is a literal, so Spark
    plans a ``WindowGroupLimit`` that keeps at most ``n`` rows per key in
    each task before the shuffle; a hot key does not move its whole history.
    """
    w = Window.partitionBy(*keys).orderBy(*tick_order_desc())
    return ticks.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= F.lit(n))
