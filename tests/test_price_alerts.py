"""Price alerts from a stream, against a plain loop over the accepted ticks."""

from __future__ import annotations

import math
from datetime import timedelta

import pytest
from conftest import bag

from tickline.operators.messages import accepted_ticks
from tickline.plans.stream_jobs import RECORD_COLUMNS, stream_price_alerts
from tickline.sources.tables import read_table
from tickline.sources.topic import subscribe
from tickline.streaming.alerts import price_alerts
from tickline.streaming.queries import start_file_sink


def expected(spark, tables: str, threshold: float) -> list[tuple]:
    reference, alerts = {}, []
    ticks = accepted_ticks(read_table(spark, tables, "tick_topic")).collect()
    for t in sorted(ticks, key=lambda t: (t.partition, t.offset)):
        if t.price is None or not math.isfinite(t.price) or t.price <= 0 or t.timestamp - t.time > timedelta(hours=1):
            continue
        before = reference.setdefault((t.partition, t.symbol), t.price)
        if abs(t.price / before - 1) >= threshold:
            alerts.append((t.partition, t.offset, t.symbol, t.time, before, t.price, t.price / before - 1))
            reference[t.partition, t.symbol] = t.price
    return alerts


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_alerts_of_a_topic(spark, request, tables):
    tables = request.getfixturevalue(tables)
    want = expected(spark, tables, 0.02)
    assert want
    assert bag(stream_price_alerts(spark, tables).collect()) == bag(want)


def test_state_outlasts_micro_batches_and_restarts(spark, small_tables, scratch):
    records = read_table(spark, small_tables, "tick_topic").select(*RECORD_COLUMNS)
    bounds = records.where("topic = 'quote_ticks'").approxQuantile("offset", [0.3, 0.6], 0.0)
    parts = [records.where(f"offset <= {bounds[0]}"), records.where(f"offset > {bounds[0]} AND offset <= {bounds[1]}"),
             # the last part delivers some records of the first one again
             records.where(f"offset > {bounds[1]} OR offset < {bounds[0] / 2}")]
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        stream = price_alerts(subscribe(spark, f"{scratch}/topic"), 0.01)
        start_file_sink(stream, f"{scratch}/out", f"{scratch}/checkpoint", partitions=4).awaitTermination()
    assert bag(spark.read.parquet(f"{scratch}/out").collect()) == bag(expected(spark, small_tables, 0.01))
