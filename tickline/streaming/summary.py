"""A stored daily price summary per symbol, kept current by a stream of ticks.

Layout: ``day=YYYY-MM-DD/version=<n>/part-*.parquet``.  The table as first built
has version 0; micro-batch ``b`` of the stream writes version ``b + 1`` of the
days it has ticks for, made from their previous version and its own ticks.  Other
days are neither read nor written, and a tick weeks late corrects its own day.

A micro-batch that is replayed after a crash starts from the versions before its
own and replaces what it wrote, so nothing counts twice.  Readers take the newest
version of every day.  Older ones stay until someone with the right to delete
removes them.  The table belongs to one stream checkpoint.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickline.functions.timefn import utc_date
from tickline.operators.closes import is_finite
from tickline.operators.messages import RECORD_KEY, with_reject_reason
from tickline.sinks import fs
from tickline.sinks.store import ForeignCheckpointError
from tickline.streaming.conf import state_partitions
from tickline.streaming.once import once

SUMMARY_COLUMNS = ["symbol", "day", "ticks", "open", "high", "low", "close", "volume"]
SUMMARY_SCHEMA = (
    "symbol string, ticks bigint, opened_at timestamp, open double, high double, low double, "
    "closed_at timestamp, close double, volume double, day date, version string"
)
OWNER = "_summary/checkpoint"


def summarise(ticks: DataFrame) -> DataFrame:
    """One row per symbol and UTC day of the ticks with a finite price."""
    own = {"ticks": F.lit(1).cast("bigint"), "opened_at": F.col("time"), "closed_at": F.col("time"),
           **{c: F.col("price") for c in ("open", "high", "low", "close")}}
    priced = ticks.where(is_finite(F.col("price")))
    volume = F.when(is_finite(F.col("volume")), F.col("volume"))
    return merge(priced.select("symbol", utc_date("time").alias("day"), *(v.alias(c) for c, v in own.items()), volume.alias("volume")))


def merge(summaries: DataFrame) -> DataFrame:
    """Summaries of parts of the same days, joined into one row per symbol and day."""
    merged = summaries.groupBy("symbol", "day").agg(
        F.sum("ticks").alias("ticks"), F.min(F.struct("opened_at", "open")).alias("first"), F.max("high").alias("high"),
        F.min("low").alias("low"), F.max(F.struct("closed_at", "close")).alias("last"), F.max("volume").alias("volume"))
    return merged.select("symbol", "day", "ticks", "first.*", "high", "low", "last.*", "volume")


class DailySummary:
    """The summary table in a folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _newest(self, days: list[date] | None = None, before: int | None = None) -> list[str]:
        """Folders of the newest version of each of ``days`` (default: all), of those below ``before``."""
        names = fs.list_names(self.spark, self.path) if days is None else [f"day={d.isoformat()}" for d in days]
        found = []
        for day in (n for n in names if n.startswith("day=")):
            versions = [v for v in fs.list_names(self.spark, f"{self.path}/{day}") if v.startswith("version=")]
            older = [v for v in versions if before is None or int(v[8:]) < before]
            found += [f"{self.path}/{day}/{max(older)}"] if older else []
        return found

    def _read(self, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(SUMMARY_SCHEMA).option("basePath", self.path)
        return reader.parquet(*folders) if folders else self.spark.createDataFrame([], SUMMARY_SCHEMA)

    def read(self) -> DataFrame:
        """The summary of every day."""
        return self._read(self._newest()).select(*SUMMARY_COLUMNS)

    def _write(self, summary: DataFrame, version: int) -> None:
        # ranges of day and symbol keep files few, and split a day with very many symbols
        rows = summary.withColumn("version", F.lit(f"{version:012d}")).repartitionByRange("day", "symbol")
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "version").parquet(self.path))

    def build(self, ticks: DataFrame) -> None:
        """Make the table from stored ticks."""
        self._write(summarise(ticks), 0)

    def add(self, ticks: DataFrame, batch_id: int) -> None:
        """Merge the ticks of micro-batch ``batch_id`` into the days they belong to."""
        fresh = summarise(ticks).persist()
        try:
            days = [r["day"] for r in fresh.select("day").distinct().collect()]
            if days:
                known = self._read(self._newest(days, before=batch_id + 1)).drop("version")
                self._write(merge(fresh.unionByName(known)), batch_id + 1)
        finally:
            fresh.unpersist()

    def bind(self, checkpoint: str) -> None:
        """Tie the table to one stream checkpoint, since versions follow its batch ids; another one is refused."""
        marker = f"{self.path}/{OWNER}"
        if not fs.exists(self.spark, marker):
            fs.write_text_new(self.spark, marker, checkpoint)
        elif fs.read_text(self.spark, marker) != checkpoint:
            raise ForeignCheckpointError(f"summary {self.path} belongs to another checkpoint than {checkpoint}")


def start_summary(records: DataFrame, summary: DailySummary, checkpoint: str, trigger: dict | None = None,
                  partitions: int | None = None) -> StreamingQuery:
    """Keep ``summary`` current with the accepted ticks of a stream of topic records."""
    summary.bind(checkpoint)
    ticks = with_reject_reason(records).where(F.col("reject_reason").isNull()).select(*RECORD_KEY, "time", "symbol", "price", "volume")
    writer = ticks.writeStream.foreachBatch(once(f"{checkpoint}/handled", summary.add)).option("checkpointLocation", checkpoint)
    with state_partitions(records.sparkSession, partitions):
        return writer.trigger(**(trigger or {"availableNow": True})).start()
