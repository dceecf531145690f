"""Per-query settings for starting streaming queries."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
PROGRESS_KEPT = "spark.sql.streaming.numRecentProgressUpdates"


@contextmanager
def state_partitions(spark: SparkSession, n: int | None) -> Iterator[None]:
    """Start the queries inside this block with ``n`` shuffle (and so state) partitions.

    A streaming query fixes its number of state partitions at its first
    start and keeps it in its checkpoint; each partition is one state store
    with its own upkeep.  ``None`` leaves the session's setting alone.
    It is restored afterwards.
    """
    if n is None:
        yield
        return
    old = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(n))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, old)
