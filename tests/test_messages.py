"""Decoding, conforming and validating messages, on payloads built here.

All payloads below are made up for the tests.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tickline.operators.messages import accepted_ticks, with_reject_reason
from tickline.plans.store_reports import encode_ticks
from tickline.schema import TICK_SCHEMA, TOPIC_RECORD_SCHEMA

A = '"symbol":"A","timestamp":"2024-01-02T14:30:00.123456+00:00"'
T0 = datetime(2024, 1, 2, 14, 30, 0, 123456)

# (payload, expected reason or None, check on the conformed row)
CASES = [
    ('{' + A + ',"price":1.5,"volume":10,"52week_change":0.2}', None, lambda r: r.volume == 10.0 and r.change_52w == 0.2),
    ('{' + A + ',"_52WeekChange":0.4}', None, lambda r: r.change_52w == 0.4),
    ('{' + A + ',"change_percent":0.3}', None, lambda r: r.change_52w == 0.3),
    ('{' + A + ',"52week_change":0.2,"change_percent":0.3}', None, lambda r: r.change_52w == 0.2),
    ('{' + A + ',"high":null,"extra":1}', None, lambda r: r.high is None and r.price is None),
    ('{' + A + ',"price":NaN,"high":Infinity,"low":-Infinity}', None,
     lambda r: math.isnan(r.price) and r.high == math.inf and r.low == -math.inf),
    ('{' + A + ',"price":"NaN","high":"Infinity"}', None, lambda r: math.isnan(r.price) and r.high == math.inf),
    ('{' + A + ',"price":"1.5","volume":3}', None, lambda r: r.price is None and r.volume == 3.0),
    ('{' + A + ',"price":true,"volume":{"a":1},"high":[1]}', None, lambda r: r.price is None and r.volume is None),
    ('{' + A + ',"price":-1,"high":1,"low":2}', None, lambda r: r.price == -1.0 and r.high < r.low),
    ('{"symbol":"A","timestamp":"2024-01-02T09:30:00-05:00"}', None, lambda r: r.time == datetime(2024, 1, 2, 14, 30)),
    ('{"symbol":"","timestamp":"2024-01-02T14:30:00Z"}', None, lambda r: r.symbol == ""),
    ('{"symbol":" a ","timestamp":"2024-01-02 14:30Z"}', None, lambda r: r.symbol == " a " and r.time == datetime(2024, 1, 2, 14, 30)),
    (None, "empty", None),
    ("", "empty", None),
    ('{"symbol":"A",', "malformed", None),
    ('[{' + A + '}]', "malformed", None),
    ("null", "malformed", None),
    ('"text"', "malformed", None),
    ('{' + A + '} trailing', "malformed", None),
    ('{' + A + '}],[{"b":2}', "malformed", None),
    ('{' + A + '},{"_end_of_message":"x"}],[{"b":2}', "malformed", None),
    ('{' + A + '},{' + A + '}', "malformed", None),
    ('{' + A + ',"_end_of_message":"x"}', None, lambda r: r.symbol == "A"),
    ("{}", "missing_time", None),
    ('{"price":"x"}', "missing_time", None),
    ('{"price":"x","symbol":"A","timestamp":"2024-01-02T14:30:00Z"}', None, lambda r: r.price is None),
    ('{"symbol":"A","timestamp":null}', "missing_time", None),
    ('{"symbol":"A","timestamp":"soon"}', "bad_time", None),
    ('{"symbol":"A","timestamp":"14:30:00"}', "bad_time", None),
    ('{"symbol":"A","timestamp":"2024-02-30T00:00:00+00:00"}', "bad_time", None),
    ('{"symbol":"A","timestamp":1704205800}', "bad_time", None),
    ('{"symbol":"A","timestamp":true}', "bad_time", None),
    ('{"Symbol":"A","timestamp":"2024-01-02T14:30:00Z"}', "missing_symbol", None),
    ('{"symbol":5,"timestamp":"2024-01-02T14:30:00Z"}', "missing_symbol", None),
]


def records(spark, payloads):
    rows = [(0, i, "quote_ticks", None, None if p is None else bytearray(p.encode()), T0, 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)


def test_reasons_and_values(spark):
    got = {r.offset: r for r in with_reject_reason(records(spark, [c[0] for c in CASES])).collect()}
    for i, (payload, reason, check) in enumerate(CASES):
        row = got[i]
        assert row.reject_reason == reason, payload
        if check is not None:
            assert check(row), payload


def test_malformed_rows_have_no_fields(spark):
    bad = [c[0] for c in CASES if c[1] in ("empty", "malformed")]
    for r in with_reject_reason(records(spark, bad)).collect():
        assert r.malformed
        assert all(getattr(r, f) is None for f in ["symbol", "ts_text", "price", "volume", "high", "low", "w52_a", "w52_b", "w52_c"])


def test_number_timestamp_has_no_text(spark):
    r = with_reject_reason(records(spark, ['{"symbol":"A","timestamp":1704205800}'])).first()
    assert r.ts_text is None and r.reject_reason == "bad_time"


def random_ticks(n: int, seed: int = 7):
    rnd = random.Random(seed)
    specials = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, 1e-300, 1.7976931348623157e308, 12000000.0]
    base = datetime(2023, 12, 31, 23, 59, 59, tzinfo=timezone.utc)
    out = []
    for _ in range(n):
        t = base + timedelta(microseconds=rnd.randrange(0, 10**12))
        sym = rnd.choice(["QZV", "", " pad ", "lower", "ÜNI", 'q"uote', "back\\slash"])
        vals = [rnd.choice(specials) if rnd.random() < 0.3 else rnd.uniform(-1e6, 1e6) for _ in range(5)]
        out.append((t, sym, *vals))
    return out


def same(a, b) -> bool:
    if a is None or b is None:
        return a is b
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


def test_encode_decode_round_trip(spark):
    ticks = spark.createDataFrame(random_ticks(500), TICK_SCHEMA)
    msgs = encode_ticks(ticks).select("key", "value")
    recs = msgs.select(F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
                       F.lit("quote_ticks").alias("topic"), "key", "value", F.current_timestamp().alias("timestamp"),
                       F.lit(0).alias("timestamp_type"))
    back = accepted_ticks(recs, distinct=False).select("time", "symbol", "price", "volume", "high", "low", "change_52w")
    def key(r):
        return (r[0], r[1], repr(r[2:]))

    want = sorted((tuple(r) for r in ticks.collect()), key=key)
    got = sorted((tuple(r) for r in back.collect()), key=key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(same(x, y) for x, y in zip(g, w)), (g, w)


def test_keys_are_symbol_bytes(spark):
    ticks = spark.createDataFrame(random_ticks(50), TICK_SCHEMA)
    for r in encode_ticks(ticks).collect():
        assert bytes(r.key) == r.symbol.encode("utf-8")


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_session_zone_does_not_change_instants(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        r = with_reject_reason(records(spark, ['{"symbol":"A","timestamp":"2024-01-02T14:30:00"}'])).select(
            F.unix_micros("time").alias("us")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert r.us == int(datetime(2024, 1, 2, 14, 30, tzinfo=timezone.utc).timestamp()) * 1_000_000


def test_json_is_parsed_once_per_row(spark):
    plan = accepted_ticks(records(spark, [CASES[0][0]]))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1
