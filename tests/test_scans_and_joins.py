"""Ordered scans, as-of lookups and offset-range joins against brute-force Python, on rows built here."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tickline.operators.asof import asof_latest
from tickline.operators.sequences import consecutive_pairs, equal_value_runs
from tickline.operators.sweeps import active_per_sweep
from tickline.schema import TICK_SCHEMA

T0 = datetime(2024, 3, 1, 20, 0)


def polls(seed: int, n: int = 600):
    """Rows spread over a few days, some keys hot, some times tied, so runs and gaps cross midnight."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = rnd.choice(["HOT"] * 6 + ["B", "c", " d"])
        t = T0 + timedelta(minutes=rnd.randrange(0, 4 * 24 * 60, 7))
        price = rnd.choice([1.0, 1.0, 2.0, math.nan, 3.0])
        rows.append((key, t, i, price))
    return rows


def py_sorted(rows, key):
    return sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))


def test_consecutive_pairs(spark):
    rows = polls(1)
    df = spark.createDataFrame(rows, "symbol string, t timestamp, id long, price double")
    got = {(r.symbol, r.id): r.next_time for r in consecutive_pairs(df, ["symbol"], "t", "id").collect()}
    for key in {r[0] for r in rows}:
        seq = py_sorted(rows, key)
        for a, b in zip(seq, seq[1:] + [None]):
            assert got[(key, a[2])] == (b[1] if b else None)


def same_price(a, b):
    return (math.isnan(a) and math.isnan(b)) or a == b


def test_equal_value_runs(spark):
    rows = polls(2)
    df = spark.createDataFrame(rows, "symbol string, t timestamp, id long, price double")
    got = Counter((r.symbol, r.first_time, r.last_time, r.length) for r in
                  equal_value_runs(df, ["symbol"], "t", "id", "price").collect())
    want = Counter()
    for key in {r[0] for r in rows}:
        seq = py_sorted(rows, key)
        start = 0
        for i in range(1, len(seq) + 1):
            if i == len(seq) or not same_price(seq[i][3], seq[i - 1][3]):
                want[(key, seq[start][1], seq[i - 1][1], i - start)] += 1
                start = i
    assert got == want


def test_asof_latest(spark):
    rnd = random.Random(3)
    ticks = []
    for _ in range(500):
        t = T0 + timedelta(minutes=rnd.randrange(0, 5 * 24 * 60, 11))
        ticks.append((t, rnd.choice(["HOT", "HOT", "B", "c"]), rnd.choice([None, 1.0, 2.0, math.nan]), 1.0, None, 2.0, 0.1))
    lefts = [(i, rnd.choice(["HOT", "B", "c", "none"]), T0 + timedelta(minutes=rnd.randrange(-60, 6 * 24 * 60, 13)))
             for i in range(300)]
    tdf = spark.createDataFrame(ticks, TICK_SCHEMA)
    ldf = spark.createDataFrame(lefts, "id long, symbol string, at timestamp")
    got = {r.id: r.tick for r in asof_latest(ldf, tdf, left_time="at").collect()}

    def k(r):
        p = r[2]
        return (r[0], (0, 0.0) if p is None else (2, 0.0) if math.isnan(p) else (1, p))

    for i, sym, at in lefts:
        cands = [r for r in ticks if r[1] == sym and r[0] <= at]
        if not cands:
            assert got[i] is None
        else:
            best = max(cands, key=k)
            assert got[i] is not None and got[i].time == best[0] and k((got[i].time, None, got[i].price)) == k(best)


def test_symbols_of_sweeps_are_found_once_and_by_many_tasks(spark):
    rnd = random.Random(5)
    at = lambda: T0 + timedelta(minutes=rnd.randrange(0, 3 * 24 * 60, 30))
    sweeps = [(k, at()) for k in range(60)]
    # entries overlap, touch, repeat, or end before they begin
    entries = [(rnd.choice("ABCDEFGH"), at(), rnd.choice([None, at(), at()])) for _ in range(50)] * 2
    found = active_per_sweep(spark.createDataFrame(sweeps, "poll_id long, instant timestamp"),
                             spark.createDataFrame(entries, "symbol string, added_at timestamp, removed_at timestamp"),
                             T0.date(), (T0 + timedelta(days=3)).date())
    want = {(k, s) for k, t in sweeps for s, a, r in entries if a <= t and (r is None or r > t)}
    assert Counter((r.poll_id, r.symbol) for r in found.collect()) == Counter(want)
    assert found.select(F.spark_partition_id()).distinct().count() > 4
