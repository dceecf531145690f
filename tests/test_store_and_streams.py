"""The chunked store and the streaming consumer, on ticks and topic files built here.

Payloads and quotes below are made up for the tests.
"""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tickline.plans.store_reports import encode_ticks
from tickline.schema import TICK_SCHEMA
from tickline.sinks.store import ForeignCheckpointError, StoreError, ensure_tick_table, open_store
from tickline.sinks.topic import publish
from tickline.sources.provider import CallableQuoteProvider
from tickline.sources.topic import read_topic, subscribe
from tickline.streaming.ingest import IngestOptions, start_ingest

UTC = timezone.utc


def ticks(n: int = 200, start: datetime = datetime(2024, 1, 1), step_minutes: int = 97):
    out = []
    for i in range(n):
        t = start + timedelta(minutes=step_minutes * i)
        out.append((t, ["A", "B", "HOT", "HOT"][i % 4], float(i), float(i * 10), None, 1.0, -0.5))
    return out


def rows_of(df):
    return Counter(tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect())


def test_write_read_keeps_repeats_and_chunks(spark, scratch):
    data = ticks() + ticks()[:5]
    store = ensure_tick_table(spark, f"{scratch}/s")
    store.write(spark.createDataFrame(data, TICK_SCHEMA))
    got = store.read().select("time", "symbol", "price", "volume", "high", "low", "change_52w")
    assert rows_of(got) == Counter(data)
    chunks = {r.chunk for r in store.read().select("chunk").distinct().collect()}
    assert all((c - date(1970, 1, 1)).days % 7 == 0 for c in chunks)


def test_rewriting_a_commit_replaces_it(spark, scratch):
    store = ensure_tick_table(spark, f"{scratch}/s")
    df = spark.createDataFrame(ticks(50), TICK_SCHEMA)
    store.write(df, commit="w-000000000001")
    store.write(df, commit="w-000000000001")
    assert store.read().count() == 50
    store.write(df, commit="w-000000000002")
    assert store.read().count() == 100


def test_range_scan_prunes_chunks(spark, scratch):
    store = ensure_tick_table(spark, f"{scratch}/s")
    store.write(spark.createDataFrame(ticks(400), TICK_SCHEMA))
    start, end = datetime(2024, 1, 5, tzinfo=UTC), datetime(2024, 1, 12, tzinfo=UTC)
    scan = store.range_scan(start, end, ["HOT"])
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(chunk" in plan and "2024-01-04" in plan
    want = [r for r in ticks(400) if r[1] == "HOT" and datetime(2024, 1, 5) <= r[0] < datetime(2024, 1, 12)]
    got = scan.collect()
    assert len(got) == len(want)
    assert [r.time for r in got] == sorted((r[0] for r in want), reverse=True)


def test_chunk_width_is_kept_with_the_store(spark, scratch):
    ensure_tick_table(spark, f"{scratch}/s", chunk_days=3)
    assert open_store(spark, f"{scratch}/s").chunk_days == 3
    with pytest.raises(StoreError):
        ensure_tick_table(spark, f"{scratch}/s", chunk_days=7)


def test_retention_and_compaction(spark, scratch):
    store = ensure_tick_table(spark, f"{scratch}/s")
    data = ticks(300)
    for i in range(3):
        store.write(spark.createDataFrame(data[i::3], TICK_SCHEMA), commit=f"part-{i}")
    before = rows_of(store.read().select("time", "symbol", "price", "volume", "high", "low", "change_52w"))
    compacted = store.compact(date(2024, 1, 15))
    assert compacted and max(compacted) + timedelta(days=7) <= date(2024, 1, 15)
    after = store.read(with_commit=True)
    assert rows_of(after.select("time", "symbol", "price", "volume", "high", "low", "change_52w")) == before
    closed = after.where(F.col("chunk") <= F.lit(date(2024, 1, 8))).select("chunk", "commit").distinct().collect()
    assert all(r.commit.startswith("compact-") for r in closed)
    store.drop_chunks_before(datetime(2024, 1, 18, tzinfo=UTC))
    kept = store.read()
    assert kept.where(F.col("chunk") + 7 <= F.lit(date(2024, 1, 18))).count() == 0
    assert kept.count() == sum(1 for r in data if r[0] >= datetime(2024, 1, 18))


def topic_files(spark, folder, payload_rows):
    """Write made-up topic records as one file per write, so a stream sees several micro-batches."""
    for i, chunk in enumerate(payload_rows):
        df = spark.createDataFrame(chunk, TICK_SCHEMA)
        publish(encode_ticks(df).select("key", "value"), folder, "quote_ticks", sequence=i, partitions=2)


def test_stream_ingest_survives_a_crash(spark, scratch):
    data = ticks(120)
    topic_files(spark, f"{scratch}/topic", [data[:40], data[40:80], data[80:]])
    store = ensure_tick_table(spark, f"{scratch}/store")
    crashes = {"left": 1}

    def crash_after_second(batch_id):
        if batch_id == 1 and crashes["left"]:
            crashes["left"] -= 1
            raise RuntimeError("crash after write")

    opts = dict(mode="fail", trigger={"availableNow": True})
    def src():
        return subscribe(spark, f"{scratch}/topic", options={"maxFilesPerTrigger": "2"})

    q = start_ingest(src(), store, f"{scratch}/ck", IngestOptions(after_write=crash_after_second, **opts))
    with pytest.raises(StreamingQueryException):
        q.awaitTermination()
    start_ingest(src(), store, f"{scratch}/ck", IngestOptions(**opts)).awaitTermination()
    got = store.read().select("time", "symbol", "price", "volume", "high", "low", "change_52w")
    assert rows_of(got) == Counter(data)
    with pytest.raises(ForeignCheckpointError):
        start_ingest(src(), store, f"{scratch}/other-ck", IngestOptions(**opts))


def test_fail_mode_writes_nothing_and_quarantine_splits(spark, scratch):
    good = ticks(10)
    topic_files(spark, f"{scratch}/topic", [good])
    bad = spark.createDataFrame([(bytearray(b"x"), bytearray(b'{"symbol":"A",'))], "key binary, value binary")
    publish(bad, f"{scratch}/topic", "quote_ticks", sequence=5)
    store = ensure_tick_table(spark, f"{scratch}/store")
    q = start_ingest(subscribe(spark, f"{scratch}/topic"), store, f"{scratch}/ck", IngestOptions(mode="fail"))
    with pytest.raises(StreamingQueryException, match="TickValidationError"):
        q.awaitTermination()
    assert store.read().count() == 0

    store2 = ensure_tick_table(spark, f"{scratch}/store2")
    opts = IngestOptions(mode="quarantine", quarantine_path=f"{scratch}/q")
    start_ingest(subscribe(spark, f"{scratch}/topic"), store2, f"{scratch}/ck2", opts).awaitTermination()
    quarantined = spark.read.parquet(f"{scratch}/q").collect()
    assert store2.read().count() == 10 and len(quarantined) == 1 and quarantined[0].reject_reason == "malformed"
    assert store2.read().count() + len(quarantined) == read_topic(spark, f"{scratch}/topic").count()


def test_empty_batches_write_nothing(spark, scratch):
    topic_files(spark, f"{scratch}/topic", [ticks(5)])
    store = ensure_tick_table(spark, f"{scratch}/store")
    seen = []
    q = start_ingest(subscribe(spark, f"{scratch}/topic"), store, f"{scratch}/ck",
                     IngestOptions(mode="fail", after_write=seen.append))
    q.awaitTermination()
    start_ingest(subscribe(spark, f"{scratch}/topic"), store, f"{scratch}/ck",
                 IngestOptions(mode="fail", after_write=seen.append)).awaitTermination()
    assert seen == [0] and store.read().count() == 5


def test_live_provider_isolates_failures(spark):
    def fetch(symbol):
        if symbol.startswith("X"):
            raise ValueError("unknown symbol")
        return {"last_price": 1.5, "last_volume": 10, "day_high": math.nan, "year_change": None}

    provider = CallableQuoteProvider(fetch, parallelism=3, clock=lambda: datetime(2024, 1, 2, tzinfo=UTC))
    symbols = spark.createDataFrame([(s,) for s in ["A", "XBAD", "b ", "XNO", "C"]], "symbol string")
    got = {r.symbol: r for r in provider.snapshot(symbols).collect()}
    assert set(got) == {"A", "XBAD", "b ", "XNO", "C"}
    assert got["XBAD"].error == "unknown symbol" and got["XBAD"].last_price is None
    assert got["A"].error is None and got["A"].last_volume == 10.0 and math.isnan(got["A"].day_high)
    assert got["A"].observed_at == datetime(2024, 1, 2)


def test_clustered_files_are_sorted_and_positions_follow_storage(spark, scratch):
    from tickline.plans.storage_jobs import stored_order

    store = ensure_tick_table(spark, f"{scratch}/s")
    data = ticks(500, step_minutes=13) + ticks(100, step_minutes=13)
    store.write(spark.createDataFrame(data, TICK_SCHEMA).repartition(7))
    files = spark.read.parquet(store.path).select(
        "chunk", "symbol", "time", F.col("_metadata.file_path").alias("f"), F.col("_metadata.row_index").alias("i")).collect()
    by_file = {}
    for r in files:
        by_file.setdefault(r.f, []).append(r)
    for rows in by_file.values():
        rows.sort(key=lambda r: r.i)
        keys = [(r.chunk, r.symbol, -r.time.timestamp()) for r in rows]
        assert keys == sorted(keys)
    got = stored_order(store).collect()
    assert Counter((r.chunk, r.symbol, r.time) for r in got) == Counter((r.chunk, r.symbol, r.time) for r in files)
    groups = {}
    for r in got:
        groups.setdefault((r.chunk, r.symbol), []).append(r)
    for rows in groups.values():
        rows.sort(key=lambda r: r.pos)
        assert [r.pos for r in rows] == list(range(1, len(rows) + 1))
        assert all(a.time >= b.time for a, b in zip(rows, rows[1:]))


def test_split_files_keep_storage_order(spark, scratch, monkeypatch):
    import tickline.sinks.store as store_module
    from tickline.plans.storage_jobs import stored_order

    monkeypatch.setattr(store_module, "MAX_ROWS_PER_FILE", 7)
    store = ensure_tick_table(spark, f"{scratch}/s")
    store.write(spark.createDataFrame(ticks(300, step_minutes=11), TICK_SCHEMA))
    files = spark.read.parquet(store.path).select(F.input_file_name().alias("f")).distinct().count()
    assert files >= 300 // 7
    groups = {}
    for r in stored_order(store).collect():
        groups.setdefault((r.chunk, r.symbol), []).append(r)
    for rows in groups.values():
        rows.sort(key=lambda r: r.pos)
        assert [r.pos for r in rows] == list(range(1, len(rows) + 1))
        assert all(a.time >= b.time for a, b in zip(rows, rows[1:]))


def test_bind_recovers_from_an_interrupted_bind(spark, scratch):
    import json as _json

    from tickline.sinks import fs

    store = ensure_tick_table(spark, f"{scratch}/s")
    fs.mkdirs(spark, f"{scratch}/ck")
    fs.write_text_new(spark, f"{scratch}/ck/_tickstore_owner.json", _json.dumps({"store": store.path, "token": "abc"}))
    assert store.bind(f"{scratch}/ck") == "abc"
    assert store.bind(f"{scratch}/ck") == "abc"
    other = ensure_tick_table(spark, f"{scratch}/t")
    with pytest.raises(ForeignCheckpointError):
        other.bind(f"{scratch}/ck")


def test_live_producer_publishes_one_sweep(spark, scratch):
    from tickline.plans.storage_jobs import read_back_messages
    from tickline.streaming.producer import start_live_producer

    def fetch(symbol):
        if symbol == "BAD":
            raise RuntimeError("timeout")
        return {"last_price": 2.5, "last_volume": 100, "day_high": 3.0, "day_low": 2.0, "year_change": 0.1}

    at = datetime(2024, 3, 5, 12, tzinfo=UTC)
    # made-up watchlist entries: one removed before the sweep, one added after it
    watchlist = spark.createDataFrame([
        (1, "core", "AAA", datetime(2024, 1, 1), None),
        (2, "core", "BAD", datetime(2024, 1, 1), None),
        (3, "etf", "AAA", datetime(2024, 1, 1), None),
        (4, "etf", "OLD", datetime(2024, 1, 1), datetime(2024, 2, 1)),
        (5, "etf", "NEW", datetime(2024, 4, 1), None),
    ], "entry_id long, list_name string, symbol string, added_at timestamp, removed_at timestamp")
    provider = CallableQuoteProvider(fetch, parallelism=2, clock=lambda: at)
    q = start_live_producer(spark, watchlist, provider, f"{scratch}/topic", f"{scratch}/ck",
                            trigger={"availableNow": True}, clock=lambda: at)
    q.awaitTermination()
    rows = read_back_messages(spark, f"{scratch}/topic", "quote_ticks").collect()
    assert [(bytes(r.key), r.symbol, r.price, r.time) for r in rows] == [(b"AAA", "AAA", 2.5, datetime(2024, 3, 5, 12))]


def test_sql_view_hides_dropped_chunks_and_prunes(spark, scratch):
    from conftest import formatted_plan

    store = ensure_tick_table(spark, f"{scratch}/s")
    store.write(spark.createDataFrame(ticks(300), TICK_SCHEMA))
    store.drop_chunks_before(datetime(2024, 1, 11, tzinfo=UTC))
    store.as_view("ticks_view")
    assert spark.sql("SELECT min(chunk) AS c FROM ticks_view").first().c == date(2024, 1, 11)
    q = spark.sql("SELECT count(*) FROM ticks_view WHERE chunk = DATE '2024-01-11' AND symbol = 'HOT'")
    plan = formatted_plan(q)
    assert "PartitionFilters: [isnotnull(chunk" in plan and "2024-01-11" in plan
    want = sum(1 for r in ticks(300) if r[1] == "HOT" and datetime(2024, 1, 11) <= r[0] < datetime(2024, 1, 18))
    assert q.first()[0] == want


def test_compaction_hides_micro_batches_by_range(spark, scratch):
    store = ensure_tick_table(spark, f"{scratch}/s")
    data = ticks(240)
    token = "0123456789ab"
    for b in range(6):
        store.write(spark.createDataFrame(data[b::6], TICK_SCHEMA), commit=f"{token}-{b:012d}")
    before = rows_of(store.read().select("time", "symbol", "price", "volume", "high", "low", "change_52w"))
    store.compact(date(2024, 1, 15))
    assert len(store.manifest.hidden_parts) == 0
    assert len(store.manifest.hidden_batches) <= 2 * 1
    assert rows_of(store.read().select("time", "symbol", "price", "volume", "high", "low", "change_52w")) == before
    late = [(datetime(2024, 1, 2, 12), "LATE", 1.0, 1.0, None, 1.0, 0.0)]
    store.write(spark.createDataFrame(late, TICK_SCHEMA), commit=f"{token}-{6:012d}")
    assert store.read().where(F.col("symbol") == "LATE").count() == 1
    store.write(spark.createDataFrame(data[0::6], TICK_SCHEMA), commit=f"{token}-{0:012d}")
    assert store.read().count() == sum(before.values()) + 1
