"""Handle every record of a stream once, however late a copy of it arrives.

A landing connector may deliver a record twice, in one micro-batch or in two
that lie far apart.  Copies within a micro-batch are identical rows and
collapse.  Against copies from earlier ones, each micro-batch notes which
offsets it held, as ranges in a folder of its own, and leaves out what an
earlier one noted.  Nothing is ever dropped for being old, and consecutive
offsets take one row however many they are.  A micro-batch that is replayed
after a crash replaces its own note, so it gives the same records again.  Once
in a while the notes so far are merged into one, so that a stream may run for
any number of micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickline.operators.messages import RECORD_KEY
from tickline.sinks import fs

#: Ranges end at multiples of this, so that records and ranges meet in an equi-join.
BUCKET = 1 << 16

#: Notes of single micro-batches are merged when there are more than this.
MERGE_AFTER = 50

RANGE_SCHEMA = "topic string, partition int, bucket bigint, first bigint, last bigint"


def batch_folder(path: str, batch_id: int) -> str:
    """The folder of one micro-batch's output under ``path``."""
    return f"{path.rstrip('/')}/batch={batch_id:012d}"


def offset_ranges(records: DataFrame) -> DataFrame:
    """The records' offsets as ranges of consecutive ones, none across a bucket border.

    Equal offsets share a rank, so they need not be made distinct first, which
    would shuffle them once more.
    """
    keys = records.select(*RECORD_KEY, F.floor(F.col("offset") / BUCKET).alias("bucket"))
    nth = F.dense_rank().over(Window.partitionBy("topic", "partition", "bucket").orderBy("offset"))
    runs = keys.withColumn("run", F.col("offset") - nth).groupBy("topic", "partition", "bucket", "run")
    return runs.agg(F.min("offset").alias("first"), F.max("offset").alias("last")).drop("run")


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges of one bucket that touch or overlap, joined."""
    order = Window.partitionBy("topic", "partition", "bucket").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("first") > reached + 1, 1).otherwise(0)
    runs = ranges.withColumn("begins", begins).withColumn("run", F.sum("begins").over(order))
    return runs.groupBy("topic", "partition", "bucket", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


def noted_before(spark: SparkSession, notes: str, batch_id: int) -> DataFrame | None:
    """The ranges that micro-batches before ``batch_id`` noted; None if there are none."""
    names = fs.list_names(spark, notes)
    merges = [n for n in names if n.startswith("merged=") and int(n[7:]) < batch_id and fs.exists(spark, f"{notes}/{n}/_SUCCESS")]
    last = int(max(merges)[7:]) if merges else -1
    single = [n for n in names if n.startswith("batch=") and last < int(n[6:]) < batch_id]
    if not merges and not single:
        return None
    read = lambda *parts: spark.read.schema(RANGE_SCHEMA).parquet(*(f"{notes}/{n}" for n in parts))
    earlier = read(*([max(merges)] if merges else []), *single)
    if len(single) <= MERGE_AFTER:
        return earlier
    merged = f"merged={batch_id - 1:012d}"
    merged_ranges(earlier).write.mode("overwrite").parquet(f"{notes}/{merged}")
    return read(merged)


def without_noted(records: DataFrame, notes: DataFrame) -> DataFrame:
    """Records whose offset lies in none of the noted ranges."""
    r, n = records.alias("r"), notes.alias("n")
    same = (
        (F.col("r.topic") == F.col("n.topic"))
        & (F.col("r.partition") == F.col("n.partition"))
        & (F.floor(F.col("r.offset") / BUCKET) == F.col("n.bucket"))
        & F.col("r.offset").between(F.col("n.first"), F.col("n.last"))
    )
    return r.join(n, same, "left_anti")


def once(notes: str, handle: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that gives ``handle`` each record of the stream once.

    The stream needs ``topic``, ``partition`` and ``offset``; ``notes`` is a
    folder that belongs to the stream's checkpoint.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        records = batch.distinct().persist(StorageLevel.MEMORY_AND_DISK)
        try:
            offset_ranges(records).write.mode("overwrite").parquet(batch_folder(notes, batch_id))
            earlier = noted_before(spark, notes, batch_id)
            handle(records if earlier is None else without_noted(records, earlier), batch_id)
        finally:
            records.unpersist()

    return run
