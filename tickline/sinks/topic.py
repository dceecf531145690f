"""Appending messages to a topic.

With ``format="kafka"`` messages go through Spark's Kafka sink, keyed by
the ``key`` column so that one symbol's messages share a partition; the
broker assigns offsets and a failed send fails the task (and the job).

Offline, a topic is a folder of Parquet files with the Kafka source's
columns, one sub-folder ``seq=<n>`` per write.  The partition is
``pmod(hash(key), partitions)``, so a key always maps to one partition, and
the offset is ``sequence * 2**44`` plus a number made of the writing task and
its count of rows: writes with different sequences never reuse an offset, and
offsets grow with the sequence.  A sequence that was written completely is left
alone, so a streaming producer that replays a micro-batch under its batch id
adds nothing, and readers never meet its records under new file names.  The
tasks that make the messages write them; nothing is shuffled or gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.sinks import fs

#: Offsets of one write occupy [sequence * 2**44, (sequence + 1) * 2**44), those of one task 2**27 of them.
SEQUENCE_SHIFT, TASK_SHIFT = 44, 27


def next_sequence(spark: SparkSession, path: str) -> int:
    """The first write sequence not yet used by the offline topic at ``path`` (0 when absent)."""
    used = [int(n.split("=", 1)[1]) for n in fs.list_names(spark, path) if n.startswith("seq=")]
    return max(used) + 1 if used else 0


def publish(messages: DataFrame, target: str, topic: str, partitions: int = 8, format: str = "parquet",
            sequence: int | None = None, options: dict[str, str] | None = None) -> None:
    """Append ``messages`` (columns ``key`` and ``value``) to ``topic``.

    For Kafka ``target`` is the bootstrap servers; offline it is the topic's
    folder.
    """
    opts = dict(options or {})
    if format == "kafka":
        (messages.select("key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", target).option("topic", topic).options(**opts).save())
        return
    spark = messages.sparkSession
    seq = next_sequence(spark, target) if sequence is None else sequence
    folder = f"{target.rstrip('/')}/seq={seq}"
    if fs.exists(spark, f"{folder}/_SUCCESS"):
        return
    part = F.pmod(F.hash(F.coalesce(F.col("key"), F.col("value"))), F.lit(partitions)).cast("int")
    # Spark's row numbers hold the task from bit 33 on
    row = F.monotonically_increasing_id()
    task, nth = F.shiftright(row, 33), row.bitwiseAND(F.lit((1 << 33) - 1))
    fits = (task < 1 << (SEQUENCE_SHIFT - TASK_SHIFT)) & (nth < 1 << TASK_SHIFT)
    number = F.when(fits, F.shiftleft(task, TASK_SHIFT) + nth).otherwise(F.raise_error(F.lit("too many tasks or rows for one write")).cast("bigint"))
    records = messages.select(
        part.alias("partition"),
        (F.lit(seq).cast("bigint") * F.lit(1 << SEQUENCE_SHIFT) + number).alias("offset"),
        F.lit(topic).alias("topic"),
        "key",
        "value",
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestamp_type"),
    )
    records.write.mode("overwrite").options(**opts).format(format).save(folder)
