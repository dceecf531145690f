"""Recovery jobs: what was lost comes back once, whatever is run again.

All payloads and commits below are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime

from conftest import bag, formatted_plan
from pyspark.sql import functions as F

from tickline.operators.messages import with_reject_reason
from tickline.plans import recovery_jobs
from tickline.plans.poll_reports import responses
from tickline.schema import TOPIC_RECORD_SCHEMA
from tickline.sinks.recovery import read_quarantined
from tickline.sinks.store import ensure_tick_table
from tickline.sources.tables import read_table
from tickline.sources.topic import read_topic

COMMITS = "query_id string, batch_id long, topic string, partition int, start_offset long, end_offset long"
AT = datetime(2024, 3, 5, 12)


def topic(spark, payloads, partition=0, key=None):
    rows = [(partition, k, "quote_ticks", key, bytearray(v.encode()), AT, 0) for k, v in payloads.items()]
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)


def tick(k):
    return f'{{"symbol": "S{k}", "timestamp": "2024-03-05T12:00:00Z", "price": {k}}}'


def test_backfill_stores_once_and_quarantines_the_rest(spark, scratch):
    records = topic(spark, {k: tick(k) if k % 5 else "no message" for k in range(40)})
    commits = spark.createDataFrame([("q/1", 0, "quote_ticks", 0, 20, 30), ("q 2", 0, "quote_ticks", 0, 0, 40)], COMMITS)
    for _ in range(2):
        stores = recovery_jobs.backfill_skipped(records, commits, scratch)
        stored = {q: sorted(r.offset for r in ensure_tick_table(spark, p).read(with_origin=True).collect()) for q, p in stores.items()}
        assert stored == {"q/1": [k for k in range(20) if k % 5], "q 2": []}
        rejected = read_quarantined(spark, stores["q/1"].replace("/store", "/quarantine")).collect()
        assert sorted((r.offset, r.reject_reason) for r in rejected) == [(k, "malformed") for k in (0, 5, 10, 15)]
    # a record that was skipped since then is added to those already there
    more = spark.createDataFrame([("q/1", 1, "quote_ticks", 0, 32, 35)], COMMITS)
    stores = recovery_jobs.backfill_skipped(records, commits.unionByName(more), scratch)
    assert ensure_tick_table(spark, stores["q/1"]).read().count() == 17


def test_every_poll_has_arrived_after_lost_ones_are_republished(spark, small_tables, scratch):
    folder = f"{scratch}/again"
    first = recovery_jobs.republish_lost_polls(spark, small_tables, folder).collect()
    assert first
    landed = read_table(spark, small_tables, "poll_topic").select(*TOPIC_RECORD_SCHEMA.fieldNames())
    appended = read_topic(spark, folder, recovery_jobs.POLL_TOPIC)
    assert recovery_jobs.lost_polls(responses(spark, small_tables), landed.unionByName(appended)).count() == 0
    assert appended.agg(F.min("offset")).first()[0] > landed.agg(F.max("offset")).first()[0]
    assert bag(recovery_jobs.republish_lost_polls(spark, small_tables, folder).collect()) == bag(first)


def test_redrive_repairs_times_and_symbols_once(spark, scratch):
    payloads = {
        0: '{"symbol": "A", "timestamp": 1709640000, "price": 1}',
        1: '{"Symbol": "A", "timestamp": "2024-03-05T12:00:00Z"}',
        2: '{"timestamp": 0}',
        3: '{"symbol": "A", "timestamp": -1}',
        4: '{"symbol": "A", "timestamp": 253402300800}',
        5: '{"symbol": "A", "timestamp": 1709640000.5}',
        6: '{"symbol": "A", "timestamp": "1709640000"}',
        7: "[]",
        8: "",
        9: tick(9),
        10: '{"symbol": "A"}',
    }
    records = topic(spark, payloads, key=bytearray(b"KEY")).unionByName(topic(spark, {0: '{"timestamp": 5}'}, partition=1))
    for _ in range(2):
        recovery_jobs.redrive(records.unionByName(records), f"{scratch}/store", f"{scratch}/quarantine")
        stored = ensure_tick_table(spark, f"{scratch}/store").read(with_origin=True).select("partition", "offset", "symbol", F.unix_seconds("time")).collect()
        assert sorted(map(tuple, stored)) == [(0, 0, "A", 1709640000), (0, 1, "KEY", 1709640000), (0, 2, "KEY", 0)]
        kept = read_quarantined(spark, f"{scratch}/quarantine").select("partition", "offset", "reject_reason").collect()
        reasons = {3: "bad_time", 4: "bad_time", 5: "bad_time", 6: "bad_time", 7: "malformed", 8: "empty", 10: "missing_time"}
        assert sorted(map(tuple, kept)) == sorted([(0, k, r) for k, r in reasons.items()] + [(1, 0, "bad_time")])


def test_lost_polls_are_found_without_gathering_the_topic(spark, small_tables):
    polls, records = (read_table(spark, small_tables, t) for t in ("quote_polls", "poll_topic"))
    lost = recovery_jobs.lost_polls(polls.union(polls), records)
    assert "BroadcastExchange" not in formatted_plan(lost)
    assert bag(lost.collect()) == bag(recovery_jobs.lost_polls(polls, records).collect())


def test_backfill_decodes_what_was_skipped_once_per_query(spark, scratch, monkeypatch):
    seen = []

    def noted(records):
        seen.append(sorted((r.query_id, r.offset) for r in records.select("query_id", "offset").collect()))
        return with_reject_reason(records)

    monkeypatch.setattr(recovery_jobs, "with_reject_reason", noted)
    records = topic(spark, {k: tick(k) for k in range(40)})
    commits = spark.createDataFrame([("a", 0, "quote_ticks", 0, 3, 40), ("b", 0, "quote_ticks", 0, 2, 40)], COMMITS)
    recovery_jobs.backfill_skipped(records, commits, scratch)
    assert seen == [[("a", 0), ("a", 1), ("a", 2), ("b", 0), ("b", 1)]]


def test_backfill_keeps_repeats_nulls_and_differing_copies_apart(spark, scratch):
    first = topic(spark, {0: tick(0), 1: tick(1), 2: ""})
    other = topic(spark, {1: tick(7)})  # another payload under an offset in use
    unread = first.limit(1).withColumn("value", F.lit(None).cast("binary")).withColumn("offset", F.lit(3).cast("long"))
    nowhere = first.limit(1).withColumn("offset", F.lit(None).cast("long"))
    records = first.unionByName(first).unionByName(other).unionByName(unread).unionByName(nowhere)
    commits = spark.createDataFrame([("q", 0, "quote_ticks", 0, 9, 10), ("q", 1, "quote_ticks", 0, None, None)], COMMITS)
    stores = recovery_jobs.backfill_skipped(records, commits, scratch)
    stored = ensure_tick_table(spark, stores["q"]).read(with_origin=True).select("offset", "symbol").collect()
    assert sorted(map(tuple, stored)) == [(0, "S0"), (1, "S1"), (1, "S7")]
    kept = read_quarantined(spark, stores["q"].replace("/store", "/quarantine")).select("offset", "value", "reject_reason").collect()
    assert sorted(map(tuple, kept)) == [(2, bytearray(), "empty"), (3, None, "empty")]
