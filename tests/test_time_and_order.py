"""Chunks, buckets and the newest-tick order, on rows built here."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta, timezone

from conftest import formatted_plan
from pyspark.sql import functions as F

from tickline.functions import timefn
from tickline.functions.timefn import chunk_of, normalize_event_time, utc_date
from tickline.operators.latest import latest_per_key, newest_n
from tickline.schema import TICK_SCHEMA


def test_chunk_boundaries(spark):
    cases = [
        ("2024-01-03T23:59:59.999999+00:00", date(2023, 12, 28)),
        ("2024-01-04T00:00:00+00:00", date(2024, 1, 4)),
        ("2024-01-03T19:00:00-05:00", date(2024, 1, 4)),
        ("1969-12-31T23:59:59+00:00", date(1969, 12, 25)),
        ("1970-01-01T00:00:00Z", date(1970, 1, 1)),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r.c for r in df.select(chunk_of(normalize_event_time("t")).alias("c")).collect()]
    assert got == [c for _, c in cases]


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 2, 23, 30, tzinfo=timezone.utc),)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert df.select(utc_date("t").alias("d")).first().d == date(2024, 1, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def order_key(row):
    """Python statement of the newest-tick order: larger is newer."""
    def measure(v):
        if v is None:
            return (0, 0.0)
        if math.isnan(v):
            return (2, 0.0)
        return (1, v)
    return (row[0], *[measure(v) for v in row[2:7]])


def tied_ticks(n: int, seed: int):
    rnd = random.Random(seed)
    t0 = datetime(2024, 3, 1)
    pool = [None, math.nan, 1.0, 2.0, -1.0, math.inf]
    rows = []
    for _ in range(n):
        t = t0 + timedelta(seconds=rnd.randrange(0, 5))
        rows.append((t, rnd.choice(["A", "B", "a", " A"]), *[rnd.choice(pool) for _ in range(5)]))
    return rows


def test_latest_matches_python_order(spark):
    rows = tied_ticks(400, 1)
    got = {r.symbol: r for r in latest_per_key(spark.createDataFrame(rows, TICK_SCHEMA)).collect()}
    for sym in {r[1] for r in rows}:
        best = max((r for r in rows if r[1] == sym), key=order_key)
        assert order_key(tuple(got[sym][c] for c in ["time", "symbol", "price", "volume", "high", "low", "change_52w"])) == order_key(best)


def test_newest_n_ranks_and_limit_before_shuffle(spark):
    rows = tied_ticks(300, 2)
    df = newest_n(spark.createDataFrame(rows, TICK_SCHEMA), 3)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    got = df.collect()
    for sym in {r[1] for r in rows}:
        mine = sorted((r for r in got if r.symbol == sym), key=lambda r: r["rank"])
        want = sorted((r for r in rows if r[1] == sym), key=order_key, reverse=True)[:3]
        assert [m["rank"] for m in mine] == list(range(1, len(want) + 1))
        assert [order_key(tuple(m)[:7]) for m in mine] == [order_key(w) for w in want]


def test_hour_and_bucket_alignment(spark):
    from tickline.functions.timefn import floor_instant, hour_start

    df = spark.createDataFrame([(datetime(2024, 3, 1, 10, 7, 59, 999999, tzinfo=timezone.utc),)], "t timestamp")
    r = df.select(hour_start("t").alias("h"), floor_instant("t", 300_000_000).alias("b")).first()
    assert r.h == datetime(2024, 3, 1, 10, 0) and r.b == datetime(2024, 3, 1, 10, 5)
    assert df.select(F.lit(1)).count() == 1


def test_full_instants_are_cast_and_read_as_by_the_pattern(spark):
    dates = ["0000-01-01", "1582-10-10", "1900-02-29", "2024-02-29", "2024-02-30", "2024-13-01", "9999-12-31"]
    times = ["00:00", "23:59:59", "23:59:60", "24:00:00", "12:30:15.5", "12:30:15.123456", "12:30:15.1234567"]
    offsets = ["", "Z", "z", "+00:00", "-00:00", "+05:45", "-18:00", "+18:01", "+05:60", "Z\n", "\n", " Z"]
    texts = [f"{d}{sep}{t}{o}" for d in dates for sep in "T " for t in times for o in offsets] + [None, "", "1709640000"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    with_offset = F.when(F.col("text").rlike(r"(Z|[+-]\d{2}:\d{2})\z"), F.col("text")).otherwise(F.concat("text", F.lit("Z")))
    by_pattern = F.when(F.col("text").rlike(timefn.ISO_INSTANT_PATTERN), F.try_to_timestamp(with_offset, F.lit(timefn.ISO_INSTANT_FORMAT)))
    found = rows.select("text", F.unix_micros(timefn.normalize_event_time("text")).alias("found"), F.unix_micros(by_pattern).alias("expected"))
    assert found.where("not (found <=> expected)").collect() == []
    assert found.where("found is not null").count() > 100
    assert "cast(text" in formatted_plan(found)
