"""Jobs that make good what the pipeline lost: skipped records, lost polls, rejected messages.

Each can be run again at any time; a second run finds nothing left to do.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.operators.messages import of_topic, with_reject_reason
from tickline.operators.ranges import skipped_records
from tickline.operators.repairs import repaired
from tickline.plans.poll_reports import quote_to_tick
from tickline.plans.storage_jobs import publish_ticks_job, read_back_messages
from tickline.schema import TICK_COLUMNS, TOPIC_RECORD_SCHEMA
from tickline.session import run_folder
from tickline.sinks import fs
from tickline.sinks.recovery import quarantine_missing, store_missing
from tickline.sinks.store import STORED_COLUMNS, ensure_tick_table
from tickline.sinks.topic import SEQUENCE_SHIFT
from tickline.sources.tables import read_table
from tickline.sources.topic import read_topic

#: The topic that polls are published to.
POLL_TOPIC = "poll_ticks"


def backfill_skipped(records: DataFrame, commits: DataFrame, folder: str) -> dict[str, str]:
    """Store the records that each consumer query skipped; returns the store of each query.

    ``records`` and ``commits`` are of one topic.  Every query has a tick store
    and a quarantine of its own under ``folder``.  Only skipped records are
    decoded.  They are written down by query and by whether they can be stored,
    then taken over from there.
    """
    spark = records.sparkSession
    skipped = with_reject_reason(skipped_records(records.select("partition", "offset", "value"), commits))
    payload = F.when(F.col("reject_reason").isNotNull(), F.col("value")).alias("value")
    checked = skipped.select("partition", "offset", *TICK_COLUMNS, "reject_reason", payload, "query_id").distinct()
    checked = checked.withColumn("rejected", F.col("reject_reason").isNotNull())
    staged = run_folder(spark, "skipped")
    checked.write.partitionBy("query_id", "rejected").parquet(staged)
    found = spark.read.schema(checked.schema).parquet(staged)
    stores = {}
    for row in commits.select("query_id").distinct().collect():
        own = found.where(F.col("query_id") == row["query_id"])
        place = f"{folder}/{quote(row['query_id'], safe='')}"
        stores[row["query_id"]] = f"{place}/store"
        store_missing(own.where("not rejected"), ensure_tick_table(spark, f"{place}/store"))
        quarantine_missing(own.where("rejected"), f"{place}/quarantine")
    return stores


def backfill_skipped_records(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Recovery job: store the records that each consumer of the tick topic skipped; the stores' rows."""
    commits = of_topic(read_table(spark, tables, "offset_commits"))
    stores = backfill_skipped(of_topic(read_table(spark, tables, "tick_topic")), commits, folder or run_folder(spark, "backfill-skipped"))
    columns = ["query_id", "partition", "offset", *STORED_COLUMNS]
    out = ensure_tick_table(spark, run_folder(spark, "no-store")).read(with_origin=True).withColumn("query_id", F.lit("")).select(*columns)
    for query, path in stores.items():
        out = out.unionByName(ensure_tick_table(spark, path).read(with_origin=True).withColumn("query_id", F.lit(query)).select(*columns))
    return out


def lost_polls(polls: DataFrame, records: DataFrame) -> DataFrame:
    """Successful polls, as ticks, of which ``records`` hold no accepted message with their symbol and time.

    Polls may be logged twice.  Repeats are removed among the lost ones, which
    are few.  Both sides are sorted by symbol and time, so neither has to fit in
    memory.
    """
    arrived = with_reject_reason(records).where(F.col("reject_reason").isNull()).select("symbol", "time")
    return quote_to_tick(polls).join(arrived.hint("merge"), ["symbol", "time"], "left_anti").dropDuplicates(["response_id"])


def republish_lost_polls(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Recovery job: publish again every successful poll whose tick never reached the topic; the new messages.

    They are appended in a folder of their own, which belongs to the topic from
    then on, at offsets beyond all that the topic has used.
    """
    appended = folder or run_folder(spark, "republished")
    landed = read_table(spark, tables, "poll_topic").select(*TOPIC_RECORD_SCHEMA.fieldNames())
    if fs.exists(spark, appended):
        landed = landed.unionByName(read_topic(spark, appended, POLL_TOPIC))
    used = landed.agg(F.max("offset")).first()[0] or 0
    publish_ticks_job(lost_polls(read_table(spark, tables, "quote_polls"), landed), appended, POLL_TOPIC, sequence=(used >> SEQUENCE_SHIFT) + 1)
    return read_back_messages(spark, appended, POLL_TOPIC)


def redrive(records: DataFrame, store_path: str, quarantine: str) -> None:
    """Store the rejected records that can be repaired, and keep the others in quarantine with their reason."""
    rejected = with_reject_reason(records).where(F.col("reject_reason").isNotNull())
    rows = repaired(rejected).select("partition", "offset", *TICK_COLUMNS, "value", "reject_reason", "recovered").distinct().persist()
    try:
        store_missing(rows.where("recovered"), ensure_tick_table(records.sparkSession, store_path))
        quarantine_missing(rows.where("not recovered"), quarantine)
    finally:
        rows.unpersist()


def redrive_quarantine(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Recovery job: repair rejected records of the tick topic and store them; the store's rows."""
    folder = folder or run_folder(spark, "redrive")
    redrive(of_topic(read_table(spark, tables, "tick_topic")), f"{folder}/store", f"{folder}/quarantine")
    stored = ensure_tick_table(spark, f"{folder}/store").read(with_origin=True)
    return stored.select("partition", "offset", *STORED_COLUMNS)
