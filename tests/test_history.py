"""The clean tick history and the thinning of old chunks, on small made-up ticks."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from conftest import bag

from tickline.plans.history_jobs import build_history, read_history, read_set_aside
from tickline.plans.store_reports import daily_last
from tickline.schema import TICK_COLUMNS, TOPIC_RECORD_SCHEMA
from tickline.sinks.store import STORED_COLUMNS, ensure_tick_table

TICKS = "time timestamp, symbol string, price double, volume double, high double, low double, change_52w double"
NOON = datetime(2024, 1, 2, 12)


def ticks(spark, *rows):
    """Ticks from (minutes after noon, symbol, price, volume); the other measures are null."""
    return spark.createDataFrame([(NOON + timedelta(minutes=m), s, p, v, None, None, None) for m, s, p, v in rows], TICKS)


def message(offset: int, text: str, topic: str = "quotes") -> tuple:
    return 0, offset, topic, None, bytearray(text, "utf-8"), NOON, 0


def test_every_tick_is_counted_or_set_aside(spark, scratch):
    stored = ticks(spark, (0, " abc\t", 5.0, None), (0, "ABC", 4.0, 2.0), (0, "ABC", 4.0, 2.0), (1, "abc", None, None),
                   (0, " \x01", 1.0, 1.0), (0, "neg", -1.0, 1.0), (0, "nan", float("nan"), 1.0), (0, "é\u2028", 3.0, 1.0))
    # made-up messages: the first landed twice, the last two cannot be stored
    sent = [message(1, '{"symbol":"Abc","timestamp":"2024-01-02T12:00:00Z","price":6,"volume":1}')] * 2 + [
        message(1, '{"symbol":"Abc","timestamp":"2024-01-02T13:00:00+01:00","price":6}', "other"),
        message(2, '{"symbol":"abc"}'), message(3, "[]")]
    build_history(stored, spark.createDataFrame(sent, TOPIC_RECORD_SCHEMA), f"{scratch}/out")
    clean = {(r.symbol, r.time): (r.price, r.volume, r.copies) for r in read_history(spark, f"{scratch}/out").collect()}
    assert clean == {("ABC", NOON): (6.0, 1.0, 5), ("ABC", NOON + timedelta(minutes=1)): (None, None, 1), ("é\u2028", NOON): (3.0, 1.0, 1)}
    aside = sorted((r.reason, r.symbol) for r in read_set_aside(spark, f"{scratch}/out").collect() if r.symbol)
    assert aside == [("empty_symbol", " \x01"), ("missing_time", "abc"), ("negative", "neg"), ("non_finite", "nan")]
    assert read_set_aside(spark, f"{scratch}/out").where("reason = 'malformed' AND value = '[]'").count() == 1
    assert sum(copies for *_, copies in clean.values()) + read_set_aside(spark, f"{scratch}/out").count() == len(stored.collect()) + 4


def test_a_history_of_nothing(spark, scratch):
    build_history(ticks(spark), spark.createDataFrame([], TOPIC_RECORD_SCHEMA), f"{scratch}/out")
    assert read_history(spark, f"{scratch}/out").count() == read_set_aside(spark, f"{scratch}/out").count() == 0


def test_thinning_keeps_the_last_tick_of_an_hour(spark, scratch):
    store = ensure_tick_table(spark, scratch)
    old = [(0, "A", 1.0, 1.0), (59, "A", 2.0, None), (59, "A", 2.0, 3.0), (59, "A", 2.0, 3.0), (60, "A", None, None), (5, "", 1.0, 1.0)]
    new = [(m + 30 * 24 * 60, s, p, v) for m, s, p, v in old]
    store.write(ticks(spark, *old, *new))
    closes = bag(daily_last(store.read()).collect())
    store.thin(date(2024, 1, 10))
    kept = bag(ticks(spark, *old[3:], *new).collect())
    assert bag(store.read().select(*TICK_COLUMNS).collect()) == kept
    assert bag(daily_last(store.read()).collect()) == closes
    # nothing is left to do, also for compaction, until a late tick comes
    assert store.thin(date(2024, 1, 10)) == [] and store.compact(date(2024, 1, 10)) == []
    store.write(ticks(spark, (58, "A", 9.0, 9.0), (180, "A", 7.0, 7.0)))
    assert len(store.thin(datetime(2024, 1, 10))) == 1
    assert bag(store.read().select(*TICK_COLUMNS).collect()) == kept + bag(ticks(spark, (180, "A", 7.0, 7.0)).collect())
    assert store.read().columns[: len(STORED_COLUMNS)] == STORED_COLUMNS
