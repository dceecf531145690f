"""Jobs whose output SQL cannot state exactly: approximate answers within their bounds,
the batch audit's counts, message format, watermarked bars and stream progress."""

from __future__ import annotations

import json
import math
import re
from collections import Counter

import pytest
from conftest import bag, duck, formatted_plan, norm
from pyspark.sql import functions as F

from tickline.plans import storage_jobs, store_reports, stream_jobs, topic_reports
from tickline.plans.reference_sql import load



@pytest.fixture(scope="module")
def mid_tables(request):
    from conftest import data_dir
    return f"{data_dir()}/sf0.01"


def exact_quantile(sorted_vals, q):
    if not sorted_vals:
        return None
    idx = min(len(sorted_vals) - 1, max(0, math.ceil(q * len(sorted_vals)) - 1))
    return sorted_vals[idx]


def within_ranks(v, vals, q, slack=0.01):
    lo, hi = exact_quantile(vals, max(0.0, q - slack)), exact_quantile(vals, min(1.0, q + slack))
    return lo - 1e-9 <= v <= hi + 1e-9


def test_delay_quantiles(spark, mid_tables):
    con = duck(mid_tables)
    sql = load("late_tick_report").split("SELECT \"partition\", \"offset\", symbol, time")[0]
    delays = sorted(r[0] for r in con.execute(
        sql + ' SELECT (epoch_us("timestamp") - epoch_us(time)) / 1000000.0 FROM accepted').fetchall())
    got = {r.q: r.delay_seconds for r in topic_reports.approx_delivery_delay_quantiles(spark, mid_tables).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, v in got.items():
        assert within_ranks(v, delays, q)


def test_distinct_symbols_daily(spark, mid_tables):
    con = duck(mid_tables)
    sql = load("late_tick_report").split("SELECT \"partition\", \"offset\", symbol, time")[0]
    exact = dict(con.execute(sql + " SELECT CAST(time AS DATE), count(DISTINCT symbol) FROM accepted GROUP BY 1").fetchall())
    got = {r.day: r.symbols for r in topic_reports.approx_distinct_symbols_daily(spark, mid_tables).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


def test_price_quantiles(spark, small_tables):
    con = duck(small_tables)
    groups = {}
    for sym, day, p in con.execute(
            "SELECT symbol, CAST(time AS DATE), price FROM tick_store WHERE price IS NOT NULL AND NOT isnan(price) AND NOT isinf(price)").fetchall():
        groups.setdefault((sym, day), []).append(p)
    got = store_reports.approx_price_quantiles(spark, small_tables).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = sorted(groups[(r.symbol, r.day)])
        assert r.p25 <= r.p50 <= r.p75
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert within_ranks(v, vals, q)


def test_top_symbols(spark, mid_tables):
    con = duck(mid_tables)
    sql = load("late_tick_report").split("SELECT \"partition\", \"offset\", symbol, time")[0]
    counts = dict(con.execute(sql + " SELECT symbol, count(*) FROM accepted GROUP BY 1").fetchall())
    total = sum(counts.values())
    got = {r.symbol: r.records for r in topic_reports.approx_top_symbols(spark, mid_tables).collect()}
    assert len(got) <= 10
    assert {s for s, n in counts.items() if n > 0.05 * total} <= set(got)
    for s, est in got.items():
        assert abs(est - counts[s]) <= 0.01 * total


def test_batch_audit_counts(spark, small_tables):
    df = topic_reports.batch_audit(spark, small_tables)
    got = bag(df.select("query_id", "batch_id", "records", "rejected", "first_time", "last_time").collect())
    want = bag(duck(small_tables).execute(load("batch_audit_counts")).fetchall())
    assert got == want
    for r in df.collect():
        assert r.schema.startswith("struct<")
        if r.sample is not None:
            assert json.loads(r.sample) is not None


def test_batch_audit_gathers_no_payloads(spark, small_tables):
    steps = formatted_plan(topic_reports.batch_audit(spark, small_tables)).split("\n\n")
    assert not [x for x in steps if ") BroadcastExchange" in x and "offset#" in x and "sample#" in x]


def test_encoded_messages(spark, small_tables):
    stamp = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}(Z|\+00:00)$")
    rows = store_reports.encoded_store(spark, small_tables).collect()
    assert len(rows) == duck(small_tables).execute("SELECT count(*) FROM tick_store").fetchall()[0][0]
    for r in rows:
        msg = json.loads(bytes(r.value).decode("utf-8"), parse_constant=float)
        assert set(msg) == {"symbol", "timestamp", "price", "volume", "high", "low", "52week_change"}
        assert bytes(r.key) == r.symbol.encode() and msg["symbol"] == r.symbol
        assert stamp.match(msg["timestamp"])


def test_watermarked_bars_match_closed_batch_bars(spark, small_tables):
    streamed = stream_jobs.stream_price_bars_watermarked(spark, small_tables)
    con = duck(small_tables)
    sql = load("late_tick_report").split("SELECT \"partition\", \"offset\", symbol, time")[0]
    ticks = con.execute(sql + " SELECT symbol, time, price FROM accepted WHERE price IS NOT NULL AND NOT isnan(price) AND NOT isinf(price)").fetchall()
    last = max(t for _, t, _ in ticks)
    rows = streamed.collect()
    assert rows
    for r in rows:
        inside = [p for s, t, p in ticks if s == r.symbol and norm(t) >= norm(r.bucket_start)
                  and (t.timestamp() - r.bucket_start.replace(tzinfo=t.tzinfo).timestamp()) < 300]
        assert r.ticks == len(inside) and r.high == max(inside) and r.low == min(inside)
        assert (last.timestamp() - r.bucket_start.replace(tzinfo=last.tzinfo).timestamp()) >= 300


def test_consumer_progress_counts_every_record(spark, small_tables):
    """A landed table is read whole by the file source, so progress counts every row of it."""
    prog = stream_jobs.stream_consumer_progress(spark, small_tables).collect()
    n = duck(small_tables).execute("SELECT count(*) FROM tick_topic").fetchall()[0][0]
    assert sum(r.input_rows for r in prog) == n
    assert [r.batch_id for r in prog] == sorted(r.batch_id for r in prog)


def test_clustered_store_laws(spark, small_tables):
    rows = storage_jobs.cluster_by_symbol_time(spark, small_tables).collect()
    want = Counter(norm(r[0]) + "|" + r[1] for r in duck(small_tables).execute("SELECT time, symbol FROM tick_store").fetchall())
    assert Counter(norm(r.time) + "|" + r.symbol for r in rows) == want
    groups = {}
    for r in rows:
        groups.setdefault((r.chunk, r.symbol), []).append(r)
    for g in groups.values():
        g.sort(key=lambda r: r.pos)
        assert [r.pos for r in g] == list(range(1, len(g) + 1))
        assert all(a.time >= b.time for a, b in zip(g, g[1:]))


def test_fail_fast_keeps_the_store(spark, small_tables):
    df = stream_jobs.ingest_fail_fast(spark, small_tables)
    want = duck(small_tables).execute("SELECT count(*) FROM tick_store").fetchall()[0][0]
    assert df.count() == want
    assert df.where(F.col("time").isNull()).count() == 0


def test_streamed_daily_close_matches_batch_close_of_closed_days(spark, small_tables):
    streamed = stream_jobs.stream_daily_close(spark, small_tables).collect()
    con = duck(small_tables)
    sql = load("late_tick_report").split("SELECT \"partition\", \"offset\", symbol, time")[0]
    rows = con.execute(sql + """ SELECT symbol, CAST(time AS DATE) AS day, time, price FROM accepted
        QUALIFY row_number() OVER (PARTITION BY symbol, CAST(time AS DATE)
            ORDER BY time DESC, price DESC NULLS LAST, volume DESC NULLS LAST, high DESC NULLS LAST,
                     low DESC NULLS LAST, change_52w DESC NULLS LAST) = 1""").fetchall()
    last = con.execute(sql + " SELECT max(time) FROM accepted").fetchall()[0][0]
    closed_before = (last.replace(tzinfo=None) - __import__("datetime").timedelta(hours=1)).date()
    want = bag((s, d, t, p) for s, d, t, p in rows if d < closed_before)
    got = bag((r.symbol, r.day, r.last_time, r.close) for r in streamed)
    assert got == want
