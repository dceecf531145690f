"""Batch jobs over the landed quote topic and the consumers' offset commits.

Every job takes the Spark session and the folder holding the tables and
returns a lazy DataFrame.  Records repeated by the landing connector (same
topic, partition and offset) count once wherever a count or a list depends
on it; jobs whose answer cannot change under exact repeats skip that
shuffle.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickline.functions.timefn import chunk_of, hour_start, seconds_between, utc_date
from tickline.operators.asof import asof_latest
from tickline.operators.latest import latest_per_key
from tickline.operators.messages import (
    DECODED_FIELDS,
    accepted_ticks,
    conform_ticks,
    decode_ticks,
    distinct_records,
    of_topic,
    with_reject_reason,
)
from tickline.operators.ranges import records_in_batches
from tickline.schema import CHANGE_52W_FIELDS, CHANGE_52W_KEYS, TICK_COLUMNS, TICK_TOPIC
from tickline.sinks.store import instant_date
from tickline.sources.tables import read_table

#: Start of the live period of the sample data: chunks ending by then were closed before live ingest.
LIVE_START = datetime(2024, 3, 4, tzinfo=timezone.utc)


def _topic(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "tick_topic")


def decoded_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Each message of the tick topic parsed and flattened, one row per landed row."""
    d = decode_ticks(of_topic(_topic(spark, tables)))
    return d.select("partition", "offset", *DECODED_FIELDS, "malformed")


def normalized_event_times(spark: SparkSession, tables: str) -> DataFrame:
    """The timestamp text of each message and the instant it denotes (null when invalid)."""
    c = conform_ticks(decode_ticks(of_topic(_topic(spark, tables))))
    return c.select("partition", "offset", "ts_text", "time")


def conformed_ticks(spark: SparkSession, tables: str) -> DataFrame:
    """Each message mapped onto the stored tick columns, one row per landed row."""
    c = conform_ticks(decode_ticks(of_topic(_topic(spark, tables))))
    return c.select("partition", "offset", *TICK_COLUMNS)


def validated_records(spark: SparkSession, tables: str) -> DataFrame:
    """Reject reason (null when storable) of every distinct record of the tick topic.

    Records are checked before repeats are removed, so the shuffle that
    removes them carries a reason per record instead of its payload.
    """
    checked = with_reject_reason(of_topic(_topic(spark, tables)))
    return distinct_records(checked.select("topic", "partition", "offset", "reject_reason")).select(
        "partition", "offset", "reject_reason")


def latest_quote_board(spark: SparkSession, tables: str) -> DataFrame:
    """Latest accepted quote per symbol from the raw message topic."""
    ticks = accepted_ticks(_topic(spark, tables), distinct=False)
    return latest_per_key(ticks).select(*TICK_COLUMNS)


def reject_reason_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted and rejected records per topic and reason."""
    checked = with_reject_reason(_topic(spark, tables).select("topic", "partition", "offset", "value"))
    recs = distinct_records(checked.select("topic", "partition", "offset", "reject_reason"))
    reason = F.coalesce(F.col("reject_reason"), F.lit("accepted")).alias("reason")
    return recs.groupBy("topic", reason).agg(F.count(F.lit(1)).alias("records"))


def legacy_field_usage(spark: SparkSession, tables: str) -> DataFrame:
    """Which name of the 52-week change the accepted records of each topic carry."""
    checked = with_reject_reason(_topic(spark, tables).select("topic", "partition", "offset", "value"))
    field = F.coalesce(
        *[F.when(F.col(f).isNotNull(), F.lit(k)) for k, f in zip(CHANGE_52W_KEYS, CHANGE_52W_FIELDS)],
        F.lit("none"),
    ).alias("field")
    ok = checked.where(F.col("reject_reason").isNull()).select("topic", "partition", "offset", field)
    return distinct_records(ok).groupBy("topic", "field").agg(F.count(F.lit(1)).alias("records"))


def late_ticks(ticks: DataFrame, threshold: timedelta) -> DataFrame:
    """Accepted ticks whose arrival trails their own time by more than ``threshold``."""
    delay = seconds_between("timestamp", "time")
    return ticks.where(delay > F.lit(threshold.total_seconds())).select(
        "partition",
        "offset",
        "symbol",
        "time",
        F.col("timestamp").alias("arrived"),
        delay.alias("delay_seconds"),
        chunk_of("time").alias("chunk"),
    )


def late_tick_report(spark: SparkSession, tables: str, threshold: timedelta = timedelta(hours=1)) -> DataFrame:
    """Accepted ticks that arrived more than ``threshold`` after their own time."""
    # late ticks are few, so repeats are removed among them only
    return distinct_records(late_ticks(accepted_ticks(_topic(spark, tables), distinct=False), threshold))


def approx_delivery_delay_quantiles(spark: SparkSession, tables: str,
                                    quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                                    accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of arrival delay (seconds) of accepted ticks.

    ``percentile_approx`` keeps a mergeable sketch per task, so the whole
    topic reduces to one small row without gathering delays anywhere; its
    rank error is at most 1/accuracy.
    """
    ticks = accepted_ticks(_topic(spark, tables))
    delay = seconds_between("timestamp", "time")
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    est = ticks.agg(F.percentile_approx(delay, qs, accuracy).alias("v"))
    return est.select(F.posexplode(F.col("v")).alias("i", "delay_seconds")).select(
        qs[F.col("i")].alias("q"), "delay_seconds"
    )


def approx_distinct_symbols_daily(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct symbols on the topic per UTC day (HyperLogLog++)."""
    ticks = accepted_ticks(_topic(spark, tables), distinct=False)
    return ticks.groupBy(utc_date("time").alias("day")).agg(
        F.approx_count_distinct("symbol", rsd).cast("double").alias("symbols")
    )


def approx_top_symbols(spark: SparkSession, tables: str, k: int = 10, least_share: float = 0.01) -> DataFrame:
    """The ``k`` symbols with the most accepted records, to spot hot keys.

    Symbols with less than ``least_share`` of all records are not listed.

    Counting per symbol is a map-side combined aggregate, so the shuffle
    carries one row per symbol and task; the count it gives is exact, which
    is within any approximation bound.  The top ``k`` come from a bounded
    ``TakeOrderedAndProject``.
    """
    ticks = accepted_ticks(_topic(spark, tables))
    # the rollup adds a row for the whole topic, which comes first
    counts = ticks.rollup("symbol").agg(F.count(F.lit(1)).cast("double").alias("records"), F.grouping("symbol").alias("all"))
    top = counts.orderBy(F.col("all").desc(), F.col("records").desc(), F.col("symbol")).limit(k + 1)
    total = F.max(F.when(F.col("all") == 1, F.col("records"))).over(Window.partitionBy())
    listed = top.withColumn("total", total).where((F.col("all") == 0) & (F.col("records") >= least_share * F.col("total")))
    return listed.select("symbol", "records").orderBy(F.col("records").desc(), F.col("symbol"))


def _sized_records(spark: SparkSession, tables: str) -> DataFrame:
    """Record keys, arrival time and key plus value length (null as 0); payloads are not carried further."""
    size = F.coalesce(F.octet_length("key"), F.lit(0)) + F.coalesce(F.octet_length("value"), F.lit(0))
    return _topic(spark, tables).select("topic", "partition", "offset", "timestamp", size.alias("size"))


def topic_partition_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Records, bytes, offset bounds and time bounds of each topic partition."""
    recs = distinct_records(_sized_records(spark, tables))
    return recs.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("size").cast("bigint").alias("bytes"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def topic_throughput_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Records and bytes per topic partition and UTC hour, with each partition's share of the hour."""
    recs = distinct_records(_sized_records(spark, tables))
    hourly = recs.groupBy("topic", "partition", hour_start("timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("records"), F.sum("size").cast("bigint").alias("bytes")
    )
    per_hour = Window.partitionBy("topic", "hour_start")
    return hourly.withColumn("share", F.col("records") / F.sum("records").over(per_hour))


def producer_retry_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Payloads sent more than once to a topic, landing under different offsets."""
    recs = distinct_records(_topic(spark, tables).select("topic", "partition", "offset", "value", "timestamp"))
    sent = recs.where(F.col("value").isNotNull() & (F.octet_length("value") > 0))
    groups = sent.groupBy("topic", "value").agg(
        F.min(F.struct("partition", "offset")).alias("first"),
        F.count(F.lit(1)).alias("sends"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    return groups.where(F.col("sends") >= 2).select(
        "topic",
        F.col("first.partition").alias("first_partition"),
        F.col("first.offset").alias("first_offset"),
        "sends",
        "first_timestamp",
        "last_timestamp",
    )


def redelivered_record_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """One row per topic record; copies delivered twice by the connector collapse."""
    recs = _topic(spark, tables)
    return distinct_records(recs).select("topic", "partition", "offset", "key", "value", "timestamp", "timestamp_type")


def consumer_lag(spark: SparkSession, tables: str) -> DataFrame:
    """How far each consumer query's committed offsets trail each partition's log end."""
    commits = read_table(spark, tables, "offset_commits")
    committed = commits.groupBy("query_id", "topic", "partition").agg(F.max("end_offset").alias("committed_offset"))
    log_end = _topic(spark, tables).groupBy("topic", "partition").agg((F.max("offset") + 1).alias("log_end_offset"))
    out = committed.join(log_end, ["topic", "partition"], "left")
    return out.select(
        "query_id", "topic", "partition", "committed_offset", "log_end_offset",
        (F.col("log_end_offset") - F.col("committed_offset")).alias("lag"),
    )


def _default_query_id(commits: DataFrame) -> str | None:
    row = commits.agg(F.min("query_id").alias("q")).first()
    return None if row is None else row["q"]


def resume_from_commits(spark: SparkSession, tables: str, query_id: str | None = None) -> DataFrame:
    """Records of the tick topic a restarted consumer still has to process.

    Each partition resumes at the largest end offset the query committed
    there; a partition it never committed resumes from its earliest record.
    """
    commits = read_table(spark, tables, "offset_commits")
    qid = query_id if query_id is not None else _default_query_id(commits)
    resume = (
        commits.where((F.col("query_id") == F.lit(qid)) & (F.col("topic") == F.lit(TICK_TOPIC)))
        .groupBy("partition")
        .agg(F.max("end_offset").alias("resume_offset"))
    )
    recs = distinct_records(of_topic(_topic(spark, tables)).select("topic", "partition", "offset", "key", "value", "timestamp"))
    joined = recs.join(resume, "partition", "left")
    pending = joined.where(F.col("resume_offset").isNull() | (F.col("offset") >= F.col("resume_offset")))
    return pending.select("partition", "offset", "key", "value", "timestamp")


def replayed_commit_report(spark: SparkSession, tables: str) -> DataFrame:
    """Batches whose commit was written more than once, as after a crash and replay."""
    commits = read_table(spark, tables, "offset_commits")
    g = commits.groupBy("query_id", "batch_id", "topic", "partition").agg(
        F.count(F.lit(1)).alias("commits"),
        F.min("start_offset").alias("s0"), F.max("start_offset").alias("s1"),
        F.min("end_offset").alias("e0"), F.max("end_offset").alias("e1"),
        F.min("committed_at").alias("first_committed_at"),
        F.max("committed_at").alias("last_committed_at"),
    )
    return g.where(F.col("commits") > 1).select(
        "query_id", "batch_id", "topic", "partition", "commits",
        ((F.col("s0") == F.col("s1")) & (F.col("e0") == F.col("e1"))).alias("same_range"),
        "first_committed_at", "last_committed_at",
    )


def batch_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Per ingested batch: records, rejects, time bounds of accepted ticks, schema and a sample.

    Records are checked before repeats are removed and matched to batches
    without their payloads; the one sample payload per batch is fetched
    afterwards by its (partition, offset).  That join hashes the few wanted
    records and lets the topic's payloads pass by, which are never gathered.
    """
    commits = read_table(spark, tables, "offset_commits")
    topic = of_topic(_topic(spark, tables))
    checked = with_reject_reason(topic)
    schema_text = checked.select("partition", "offset", *DECODED_FIELDS, "malformed", "time", "change_52w").schema.simpleString()
    recs = distinct_records(checked.select("topic", "partition", "offset", "reject_reason", "time"))
    in_batch = records_in_batches(recs, commits.where(F.col("topic") == F.lit(TICK_TOPIC)))
    ok = F.col("reject_reason").isNull()
    per_batch = in_batch.groupBy("query_id", "batch_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(~ok, F.lit(1))).alias("rejected"),
        F.min(F.when(ok, F.col("time"))).alias("first_time"),
        F.max(F.when(ok, F.col("time"))).alias("last_time"),
        F.min(F.when(ok, F.struct("partition", "offset"))).alias("s"),
    )
    wanted = per_batch.where(F.col("s").isNotNull()).select(
        "query_id", "batch_id", F.col("s.partition").alias("partition"), F.col("s.offset").alias("offset"))
    payloads = of_topic(read_table(spark, tables, "tick_topic")).select(
        "partition", "offset", F.col("value").cast("string").alias("sample"))
    samples = wanted.hint("shuffle_hash").join(payloads, ["partition", "offset"]).dropDuplicates(["query_id", "batch_id"])
    batches = commits.select("query_id", "batch_id").distinct()
    out = batches.join(per_batch, ["query_id", "batch_id"], "left").join(
        samples.select("query_id", "batch_id", "sample"), ["query_id", "batch_id"], "left")
    return out.select(
        "query_id", "batch_id",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
        "first_time", "last_time",
        F.lit(schema_text).alias("schema"),
        "sample",
    )


def _successful_polls(spark: SparkSession, tables: str) -> DataFrame:
    polls = read_table(spark, tables, "quote_polls").where(F.col("error").isNull())
    return polls.dropDuplicates(["response_id"])


def reconcile_polls_topic(spark: SparkSession, tables: str) -> DataFrame:
    """Successful polls against accepted topic ticks per symbol and UTC day."""
    polls = _successful_polls(spark, tables).groupBy("symbol", utc_date("observed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("polls_ok")
    )
    ticks = accepted_ticks(_topic(spark, tables)).groupBy("symbol", utc_date("time").alias("day")).agg(
        F.count(F.lit(1)).alias("ticks")
    )
    both = polls.join(ticks, ["symbol", "day"], "full")
    return both.select(
        "symbol", "day",
        F.coalesce("polls_ok", F.lit(0)).cast("bigint").alias("polls_ok"),
        F.coalesce("ticks", F.lit(0)).cast("bigint").alias("ticks"),
        (F.coalesce("ticks", F.lit(0)) - F.coalesce("polls_ok", F.lit(0))).cast("bigint").alias("diff"),
    )


def pipeline_latency(spark: SparkSession, tables: str, accuracy: int = 10_000) -> DataFrame:
    """Per symbol, how long ticks take from a successful poll to the topic, and how many polls never arrive.

    A poll's tick is the accepted record with its symbol and time that arrived
    first.  The quantiles come from one mergeable sketch per symbol, with a rank
    error of at most 1/``accuracy``, so no symbol's delays are gathered or sorted.
    """
    polls = _successful_polls(spark, tables).select("symbol", F.col("observed_at").alias("time"))
    ticks = accepted_ticks(read_table(spark, tables, "poll_topic"), topic=None, distinct=False)
    arrivals = ticks.groupBy("symbol", "time").agg(F.min("timestamp").alias("arrived"))
    delay = seconds_between("arrived", "time")
    found = polls.join(arrivals, ["symbol", "time"], "left").groupBy("symbol").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count(F.when(F.col("arrived").isNull(), F.lit(1))).alias("missing"),
        F.percentile_approx(delay, F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), accuracy).alias("q"),
    )
    return found.select("symbol", "polls", "missing", *(F.get("q", F.lit(i)).alias(p) for i, p in enumerate(["p50", "p90", "p99"])))


def current_quotes_all_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Current quote per symbol over stored history and the live topic together.

    When the same tick is both stored and on the topic, the topic wins:
    ``source`` is the last tie-break and 'topic' sorts above 'store'.
    """
    store = read_table(spark, tables, "tick_store").select(*TICK_COLUMNS, F.lit("store").alias("source"))
    topic = accepted_ticks(_topic(spark, tables), distinct=False).select(*TICK_COLUMNS, F.lit("topic").alias("source"))
    best = latest_per_key(store.unionByName(topic), extra=["source"])
    return best.select(*TICK_COLUMNS, "source")


def asof_quote_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """For each successful poll, the accepted topic tick of its symbol in force at that moment."""
    polls = _successful_polls(spark, tables).select("response_id", "symbol", "observed_at")
    ticks = accepted_ticks(_topic(spark, tables), distinct=False).select(*TICK_COLUMNS)
    found = asof_latest(polls, ticks, left_time="observed_at")
    return found.select(
        "response_id", "symbol", "observed_at",
        F.col("tick.time").alias("tick_time"), F.col("tick.price").alias("tick_price"),
    )



def reopened_chunks(spark: SparkSession, tables: str, closed_before: datetime = LIVE_START) -> DataFrame:
    """Closed storage chunks that accepted topic ticks will write into.

    A chunk is closed when its whole range ends by ``closed_before``
    (chunk + 7 days <= that day); compaction rewrites such chunks once.
    Late ticks land in the chunk of their own time, so every closed chunk
    receiving accepted ticks needs compacting again.  One row per such
    chunk: late_ticks (distinct records), symbols, first and last arrival,
    and stored_rows already held there (0 when none).
    """
    limit = instant_date(closed_before) - timedelta(days=7)
    ticks = accepted_ticks(_topic(spark, tables), distinct=False).withColumn("chunk", chunk_of("time"))
    late = distinct_records(ticks.where(F.col("chunk") <= F.lit(limit))).groupBy("chunk").agg(
        F.count(F.lit(1)).alias("late_ticks"),
        F.count_distinct("symbol").alias("symbols"),
        F.min("timestamp").alias("first_arrival"),
        F.max("timestamp").alias("last_arrival"),
    )
    stored = read_table(spark, tables, "tick_store").where(chunk_of("time") <= F.lit(limit)).groupBy(
        chunk_of("time").alias("chunk")).agg(F.count(F.lit(1)).alias("stored_rows"))
    out = late.join(stored, "chunk", "left")
    return out.select("chunk", "late_ticks", "symbols", "first_arrival", "last_arrival",
                      F.coalesce("stored_rows", F.lit(0)).cast("bigint").alias("stored_rows"))
