"""Append recovered records to a tick store or a quarantine, each of them once.

A recovery job may be run again, or stop half-way and be restarted.  What was
written tells which records are done, by partition and offset, so nothing is
added twice and nothing is left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickline.schema import TICK_COLUMNS
from tickline.sinks import fs
from tickline.sinks.store import ORIGIN, TickStore

QUARANTINE_SCHEMA = "partition int, offset bigint, value binary, reject_reason string"


def store_missing(ticks: DataFrame, store: TickStore) -> None:
    """Store those ticks (with ``partition`` and ``offset``) whose record the store does not hold yet."""
    missing = ticks.select(*TICK_COLUMNS, *ORIGIN).join(store.read(with_origin=True).select(*ORIGIN), ORIGIN, "left_anti").persist()
    try:
        if not missing.isEmpty():
            store.write(missing)
    finally:
        missing.unpersist()


def read_quarantined(spark: SparkSession, path: str) -> DataFrame:
    """Quarantined records of a recovery job; none if it has not run yet."""
    if not fs.exists(spark, path):
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path)


def quarantine_missing(rejected: DataFrame, path: str) -> None:
    """Quarantine those rejected records, with their payload and reason, that are not there yet."""
    columns = [c.split()[0] for c in QUARANTINE_SCHEMA.split(", ")]
    known = read_quarantined(rejected.sparkSession, path).select(*ORIGIN)
    rejected.select(*columns).join(known, ORIGIN, "left_anti").write.mode("append").parquet(path)
