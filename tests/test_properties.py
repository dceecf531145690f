"""Property tests on generated inputs: encoding round-trips exactly, and timestamp text parses
exactly as an independent Python reading of the accepted ISO-8601 shape.

All generated symbols, payloads and timestamp strings are made up for the tests.
"""

from __future__ import annotations

import math
import re
from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickline.functions.timefn import normalize_event_time
from tickline.operators.messages import accepted_ticks
from tickline.plans.store_reports import encode_ticks
from tickline.schema import TICK_SCHEMA

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

measures = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True, width=64))
symbols = st.text(min_size=0, max_size=12)
instants = st.datetimes(min_value=datetime(1900, 1, 1), max_value=datetime(2200, 1, 1))
ticks = st.tuples(instants, symbols, measures, measures, measures, measures, measures)


def same(a, b) -> bool:
    if a is None or b is None:
        return a is b
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


@SETTINGS
@given(st.lists(ticks, min_size=1, max_size=60))
def test_round_trip(spark, rows):
    df = spark.createDataFrame(rows, TICK_SCHEMA)
    msgs = encode_ticks(df).select(
        F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"), F.lit("quote_ticks").alias("topic"),
        "key", "value", F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestamp_type"),
        F.col("symbol").alias("_sent_symbol"), F.col("time").alias("_sent_time"),
    )
    back = accepted_ticks(msgs, distinct=False).collect()
    assert len(back) == len(rows)

    def key(r):
        return (r[0], r[1], repr([None if v is None else ("nan" if math.isnan(v) else v) for v in r[2:]]))

    for got, want in zip(sorted((tuple(r)[4:11] for r in back), key=key), sorted(rows, key=key)):
        assert all(same(g, w) for g, w in zip(got, want)), (got, want)


ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?(Z|[+-]\d{2}:\d{2})?$")


def python_instant(text: str | None) -> datetime | None:
    """Independent reading of the accepted shape: exact calendar, ranges and offsets."""
    if text is None:
        return None
    m = ISO.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, off = m.groups()
    try:
        if off in (None, "Z"):
            tz = timezone.utc
        else:
            oh, om = int(off[1:3]), int(off[4:6])
            if oh > 18 or om > 59 or (oh == 18 and om > 0):
                return None
            sign = 1 if off[0] == "+" else -1
            tz = timezone(sign * timedelta(hours=oh, minutes=om))
        micros = int((frac or "0").ljust(6, "0"))
        t = datetime(int(y), int(mo), int(d), int(h), int(mi), int(s or 0), micros, tzinfo=tz)
    except ValueError:
        return None
    return t.astimezone(timezone.utc).replace(tzinfo=None)


def iso_texts():
    base = st.builds(
        lambda t, sep, secs, frac, off: t.strftime("%Y-%m-%d") + sep + t.strftime("%H:%M")
        + ((":" + t.strftime("%S") + frac) if secs else "") + off,
        st.datetimes(min_value=datetime(1000, 1, 1), max_value=datetime(9998, 12, 31)),
        st.sampled_from(["T", " "]), st.booleans(),
        st.sampled_from(["", ".5", ".123", ".123456", ".1234567"]),
        st.sampled_from(["", "Z", "+00:00", "-05:00", "+05:30", "+14:00", "-12:00", "+1:00", "z", "+0530"]),
    )
    broken = st.sampled_from([
        "soon", "14:30:00", "2024-02-30T00:00:00", "2024-13-01T00:00:00", "2024-01-01T24:00:00",
        "2024-01-01T23:60:00", "2024-01-01T23:59:60", "1704205800", "", " 2024-01-01T00:00:00", "2024-1-01T00:00:00",
        "2024-01-01T00:00:00+25:00", "2024-01-01t00:00:00", "2023-02-29 10:00", "2024-02-29 10:00",
    ])
    return st.one_of(base, broken, st.none())


@SETTINGS
@given(st.lists(iso_texts(), min_size=1, max_size=80))
def test_timestamp_text_parses_like_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.i for r in df.select(normalize_event_time("t").alias("i")).collect()]
    for text, value in zip(texts, got):
        assert value == python_instant(text), text
