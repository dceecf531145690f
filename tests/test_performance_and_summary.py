"""Price series, latency and the streamed daily summary, by their purpose rather than by reference SQL."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import pytest
from conftest import duck, formatted_plan
from pyspark.sql import functions as F

from tickline.plans import performance_reports, topic_reports
from tickline.plans.reference_sql import load
from tickline.sinks import fs
from tickline.sinks.store import ForeignCheckpointError
from tickline.sources.tables import read_table
from tickline.streaming.summary import DailySummary

TICKS = "time timestamp, symbol string, price double, volume double"
NOON = datetime(2024, 3, 5, 12)


def folders(spark, summary):
    return {d: sorted(fs.list_names(spark, f"{summary.path}/{d}")) for d in fs.list_names(spark, summary.path) if d.startswith("day=")}


def test_a_replayed_batch_changes_nothing_and_a_late_tick_only_its_day(spark, scratch):
    summary = DailySummary(spark, scratch)
    ticks = lambda *rows: spark.createDataFrame([(NOON + timedelta(hours=h), "A", p, v) for h, p, v in rows], TICKS)
    summary.build(ticks((0, 5.0, 10.0), (24, 6.0, 20.0), (1, float("nan"), 99.0)))
    before = folders(spark, summary)
    for _ in range(2):
        summary.add(ticks((-2, 4.0, float("inf")), (1, 7.0, None), (1, 8.0, 12.0)), 0)
        rows = {r.day: tuple(r)[2:] for r in summary.read().collect()}
        # ticks, open, high, low, close, volume
        assert rows == {date(2024, 3, 5): (4, 4.0, 8.0, 4.0, 8.0, 12.0), date(2024, 3, 6): (1, 6.0, 6.0, 6.0, 6.0, 20.0)}
    after = folders(spark, summary)
    assert after["day=2024-03-06"] == before["day=2024-03-06"]
    assert len(after["day=2024-03-05"]) == 2
    summary.bind("checkpoint-a")
    summary.bind("checkpoint-a")
    with pytest.raises(ForeignCheckpointError):
        summary.bind("checkpoint-b")


def test_latency_quantiles_lie_within_their_ranks(spark, small_tables):
    sql = "WITH " + load("republish_lost_polls").split("WITH ", 1)[1].split("SELECT CAST(p.symbol AS BLOB)")[0] + """
        SELECT p.symbol, epoch_us(min(t.arrived)) - epoch_us(any_value(p.observed_at)) AS delay
        FROM polls p LEFT JOIN (SELECT symbol, time, "timestamp" AS arrived FROM checked WHERE reject_reason IS NULL) t
          ON t.symbol = p.symbol AND t.time = p.observed_at GROUP BY p.response_id, p.symbol"""
    delays = {}
    for symbol, delay in duck(small_tables).execute(sql).fetchall():
        delays.setdefault(symbol, []).append(None if delay is None else delay / 1e6)
    found = topic_reports.pipeline_latency(spark, small_tables).collect()
    assert {r.symbol for r in found} == set(delays)
    for row in found:
        known = sorted(d for d in delays[row.symbol] if d is not None)
        n = len(known)
        assert (row.polls, row.missing) == (len(delays[row.symbol]), len(delays[row.symbol]) - n)
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            if not n:
                assert value is None
                continue
            low, high = math.floor((q - 0.01) * n), math.ceil((q + 0.01) * n) + 1
            assert known[min(max(low, 1), n) - 1] <= value <= known[min(max(high, 1), n) - 1]


def test_hourly_series_has_no_gap_and_carries_prices_on(spark):
    rows = [(NOON + timedelta(minutes=m), "A", p, None) for m, p in ((5, 1.0), (5, 2.0), (50, 1.5), (200, 3.0), (201, None), (900, float("inf")))]
    found = performance_reports.hourly_prices(spark.createDataFrame(rows, TICKS)).orderBy("hour_start").collect()
    assert [(r.hour_start, r.price, r.filled) for r in found] == [
        (NOON, 1.5, False), (NOON + timedelta(hours=1), 1.5, True), (NOON + timedelta(hours=2), 1.5, True), (NOON + timedelta(hours=3), 3.0, False)]


def test_no_raw_tick_is_ordered(spark, small_tables):
    """Windows only see one row per symbol and hour or day: each follows an aggregate."""
    for job in (performance_reports.hourly_price_grid, performance_reports.daily_movers, performance_reports.symbol_risk_report):
        plan = job(spark, small_tables)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.rfind("Window [") < plan.rfind("Aggregate [")


def test_movers_are_limited_before_the_shuffle(spark, small_tables):
    plan = formatted_plan(performance_reports.daily_movers(spark, small_tables))
    assert "WindowGroupLimit" in plan


def test_members_are_those_at_midnight(spark):
    midnight = datetime(2024, 3, 5)
    second = timedelta(microseconds=1)
    rows = [("exact", midnight, None), ("late", midnight + second, None), ("left", midnight - second, midnight), ("stayed", midnight - second, midnight + second)]
    entries = spark.createDataFrame([(n, n, a, r) for n, a, r in rows], "list_name string, symbol string, added_at timestamp, removed_at timestamp")
    day = spark.createDataFrame([(midnight.date(), midnight.date())], "first date, last date")
    assert {r.symbol for r in performance_reports.memberships(entries, day).collect()} == {"exact", "stayed"}
    assert performance_reports.memberships(entries, day.where("false")).count() == 0
    assert performance_reports.memberships(entries, day.agg(F.min("first").alias("first"), F.max("last").alias("last"))).columns == ["list_name", "symbol", "day"]
