"""Streams over many micro-batches: late copies, files out of time order, replays."""

from datetime import datetime, timedelta

import pytest
from conftest import bag, formatted_plan
from pyspark.sql import functions as F

from tickline.plans.storage_jobs import read_back_messages
from tickline.plans import stream_jobs, topic_reports
from tickline.schema import TICK_COLUMNS
from tickline.sinks.store import ensure_tick_table
from tickline.sinks.topic import publish
from tickline.sources.tables import read_table
from tickline.sources.topic import subscribe
from tickline.streaming import once, producer
from tickline.streaming.ingest import IngestOptions, read_quarantine, start_ingest
from tickline.streaming.once import offset_ranges

FILES = 4


@pytest.fixture(scope="module")
def split_tables(spark, small_tables, tmp_path_factory):
    """The topic as several files, newest records first, each file repeating some records of the one before."""
    root = str(tmp_path_factory.mktemp("split"))
    topic = read_table(spark, small_tables, "tick_topic").withColumn("part", F.ntile(FILES).over(stream_order()))
    for k in range(1, FILES + 1):
        again = (F.col("part") == k - 1) & (F.col("offset") % 7 == 0)
        part = topic.where((F.col("part") == k) | again).drop("part")
        part.coalesce(1).write.mode("append").parquet(f"{root}/tick_topic.parquet")
    return root


def stream_order():
    from pyspark.sql import Window

    return Window.orderBy(F.col("timestamp").desc(), "topic", "partition", "offset")


@pytest.fixture()
def one_file_at_a_time(monkeypatch, split_tables):
    def stream(spark, tables, topic="quote_ticks"):
        return subscribe(spark, f"{split_tables}/tick_topic.parq[u]et", topic, options={"maxFilesPerTrigger": "1"})

    monkeypatch.setattr(stream_jobs, "_topic_stream", stream)


JOBS = ["subscribe_ticks", "stream_dedup_redelivered", "stream_reject_counts", "stream_late_tick_alerts", "stream_latest_quotes",
        "ingest_quarantine_output", "ingest_restart_exactly_once", "ingest_fail_fast"]


@pytest.mark.parametrize("name", JOBS)
def test_many_micro_batches_give_what_one_gives(spark, small_tables, name, monkeypatch, split_tables):
    job = getattr(stream_jobs, name)
    whole = bag(job(spark, small_tables).collect())
    assert whole
    monkeypatch.setattr(stream_jobs, "_topic_stream", lambda s, _, topic="quote_ticks": subscribe(
        s, f"{split_tables}/tick_topic.parq[u]et", topic, options={"maxFilesPerTrigger": "1"}))
    assert bag(job(spark, small_tables).collect()) == whole


def test_every_distinct_record_is_stored_or_quarantined(spark, small_tables, one_file_at_a_time):
    history = read_table(spark, small_tables, "tick_store").select(*TICK_COLUMNS, "batch_id")
    stored = stream_jobs.ingest_ticks_to_store(spark, small_tables).select(*TICK_COLUMNS, "batch_id")
    new = bag(stored.collect()) - bag(history.collect())
    accepted = topic_reports.validated_records(spark, small_tables).where("reject_reason is null").count()
    assert sum(new.values()) == accepted
    assert not bag(history.collect()) - bag(stored.collect())
    assert {row[-1] for row in new} == set(range(FILES))


def test_merged_notes_still_tell_copies_apart(spark, small_tables, one_file_at_a_time, monkeypatch):
    monkeypatch.setattr(once, "MERGE_AFTER", 1)
    found = stream_jobs.stream_dedup_redelivered(spark, small_tables)
    expected = read_table(spark, small_tables, "tick_topic").distinct()
    assert found.count() == found.distinct().count() == expected.count()


def test_merged_ranges_join_what_touches(spark):
    ranges = [("t", 0, 0, 1, 3), ("t", 0, 0, 4, 9), ("t", 0, 0, 5, 6), ("t", 0, 0, 11, 12), ("t", 1, 0, 10, 10)]
    found = once.merged_ranges(spark.createDataFrame(ranges, once.RANGE_SCHEMA)).collect()
    assert sorted((r.partition, r[3], r[4]) for r in found) == [(0, 1, 9), (0, 11, 12), (1, 10, 10)]


def test_progress_of_every_micro_batch_is_kept(spark, scratch, one_file_at_a_time, split_tables):
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    rows = stream_jobs.stream_consumer_progress(spark, split_tables).collect()
    assert len([r for r in rows if r.input_rows]) == FILES


def test_republished_sequence_changes_nothing(spark, scratch):
    rows = spark.createDataFrame([(bytearray(b"A"), bytearray(b'{"symbol":"A","timestamp":"2024-01-01T00:00:00Z"}'))] * 50, "key binary, value binary")
    store = ensure_tick_table(spark, f"{scratch}/store")

    def ingest():
        opts = IngestOptions(mode="quarantine", quarantine_path=f"{scratch}/quarantine")
        start_ingest(subscribe(spark, f"{scratch}/topic"), store, f"{scratch}/checkpoint", opts).awaitTermination()
        return store.read().count()

    publish(rows.repartition(5), f"{scratch}/topic", "quote_ticks", sequence=3)
    files = spark.read.parquet(f"{scratch}/topic").select(F.input_file_name()).distinct().count()
    assert files == 5
    assert ingest() == 50
    publish(rows, f"{scratch}/topic", "quote_ticks", sequence=3)
    assert ingest() == 50
    assert read_quarantine(spark, f"{scratch}/quarantine").count() == 0


def test_sweeps_that_arrive_newest_first_are_all_polled(spark, small_tables, scratch):
    polls = read_table(spark, small_tables, "quote_polls")
    from pyspark.sql import Window

    parts = polls.withColumn("part", F.ntile(3).over(Window.orderBy(F.col("observed_at").desc())))
    for k in (1, 2, 3):
        parts.where(F.col("part") == k).drop("part").coalesce(1).write.mode("append").parquet(f"{scratch}/polls")
    stream = spark.readStream.schema(polls.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/polls")
    seen = []
    producer.start_sweep_stream(stream, lambda: polls, lambda: read_table(spark, small_tables, "watchlist"), f"{scratch}/checkpoint",
                                lambda answers, _: seen.extend(answers.select("poll_id", "symbol").collect()), partitions=4).awaitTermination()
    whole = stream_jobs.quote_poll_stream(spark, small_tables).select("poll_id", "symbol").collect()
    assert bag(seen) == bag(whole)


def test_sweeps_that_arrive_while_the_producer_runs_are_polled(spark, small_tables, scratch):
    polls = read_table(spark, small_tables, "quote_polls")
    middle = polls.agg(F.percentile_approx("poll_id", 0.5)).first()[0]
    early, late = polls.where(F.col("poll_id") <= middle), polls.where(F.col("poll_id") > middle)
    early.write.parquet(f"{scratch}/polls")
    table = lambda name, path: lambda: spark.read.schema(polls.schema).parquet(path) if name is None else read_table(spark, small_tables, name)
    stream = spark.readStream.schema(polls.schema).parquet(f"{scratch}/polls")
    running = producer.start_producer(stream, table(None, f"{scratch}/polls"), table("watchlist", None), f"{scratch}/topic", f"{scratch}/checkpoint",
                                      trigger={"processingTime": "1 second"}, partitions=4)
    try:
        running.processAllAvailable()
        before = read_back_messages(spark, f"{scratch}/topic", "quote_ticks").count()
        late.write.mode("append").parquet(f"{scratch}/polls")
        running.processAllAvailable()
    finally:
        running.stop()
    found = read_back_messages(spark, f"{scratch}/topic", "quote_ticks").collect()
    assert 0 < before < len(found)
    assert bag(found) == bag(stream_jobs.produce_quote_messages(spark, small_tables).collect())


def test_only_the_wanted_sweeps_are_deduplicated(spark, small_tables):
    polls = read_table(spark, small_tables, "quote_polls")
    answers = producer.sweep_answers(polls.select("poll_id").limit(1), polls, read_table(spark, small_tables, "watchlist"))
    plan = answers._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rfind("LeftSemi") > plan.find("Aggregate [response_id")


def test_offset_ranges_join_consecutive_offsets(spark):
    offsets = [1, 2, 3, 5, 65535, 65536, 1 << 41]
    ranges = offset_ranges(spark.createDataFrame([("t", 0, o) for o in offsets * 2], "topic string, partition int, offset long"))
    assert sorted((r.first_offset, r.last_offset) for r in ranges.select(F.col("first").alias("first_offset"), F.col("last").alias("last_offset")).collect()) == [
        (1, 3), (5, 5), (65535, 65535), (65536, 65536), (1 << 41, 1 << 41)]


def test_second_compaction_writes_nothing_and_a_late_tick_only_its_chunk(spark, scratch):
    store = ensure_tick_table(spark, scratch)
    start = datetime(2024, 1, 1)
    tick = lambda at: (at, "A", 1.0, 1.0, 1.0, 1.0, 0.0)
    schema = "time timestamp, symbol string, " + ", ".join(f"{c} double" for c in TICK_COLUMNS[2:])
    store.write(spark.createDataFrame([tick(start + timedelta(days=k)) for k in range(30)], schema))
    closed = datetime(2024, 3, 1)
    assert len(store.compact(closed)) >= 4
    assert store.compact(closed) == []
    store.write(spark.createDataFrame([tick(start)], schema))
    assert len(store.compact(closed)) == 1
    assert store.read().count() == 31


def test_store_refuses_ticks_without_time_or_symbol(spark, scratch):
    store = ensure_tick_table(spark, scratch)
    schema = "time timestamp, symbol string, " + ", ".join(f"{c} double" for c in TICK_COLUMNS[2:])
    for row in ((None, "A"), (datetime(2024, 1, 1), None)):
        with pytest.raises(Exception, match="a stored tick needs a"):
            store.write(spark.createDataFrame([(*row, 1.0, 1.0, 1.0, 1.0, 0.0)], schema))


@pytest.mark.parametrize("job", [topic_reports.validated_records, topic_reports.late_tick_report])
def test_repeats_are_removed_by_hashing(spark, small_tables, job):
    plan = formatted_plan(job(spark, small_tables))
    assert "SortAggregate" not in plan
    assert "RoundRobin" not in plan


def test_offsets_are_shuffled_once_to_find_their_ranges(spark):
    rows = [("t", 0, o) for o in (7, 7, 8, 8, 8, 10, None, None)] + [(None, None, 6), (None, None, 6)]
    ranges = offset_ranges(spark.createDataFrame(rows, "topic string, partition int, offset long"))
    assert formatted_plan(ranges).count("Arguments: hashpartitioning") == 1
    found = [(r["topic"], r["first"], r["last"]) for r in ranges.collect()]
    assert sorted(found, key=str) == sorted([("t", 7, 8), ("t", 10, 10), ("t", None, None), (None, 6, 6)], key=str)


def test_only_identical_copies_of_a_record_collapse(spark, scratch):
    rows = [("t", 0, 5, "a"), ("t", 0, 5, "a"), ("t", 0, 5, "b"), ("t", 0, 5, None), ("t", 0, None, "a"), ("t", 0, None, "a"), (None, None, 6, "a")]
    records = spark.createDataFrame(rows, "topic string, partition int, offset long, value string")
    seen = []
    handle = once.once(f"{scratch}/notes", lambda batch, _: seen.append(bag(batch.collect())))
    handle(records, 0)
    handle(records, 1)
    assert seen == [bag(set(rows)), bag([("t", 0, None, "a"), (None, None, 6, "a")])]
