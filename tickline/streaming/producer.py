"""The producer: poll the watchlist once per sweep and publish successful quotes.

Sweeps arrive as a stream (one row per sweep response, or any stream with
``poll_id`` and ``observed_at``).  For each micro-batch the new sweeps are
resolved against the watchlist, every active symbol is fetched from the
provider (one symbol's failure leaves the others alone), failures are
dropped without retry, successes are renamed to tick columns, encoded as
JSON keyed by symbol and published.  Publishing is the first and only
action on fetched quotes, so a retried task cannot send a quote that
differs from one already used elsewhere.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickline.functions.codec import encode_value
from tickline.operators.sweeps import active_per_sweep, day_bounds, sweep_instants
from tickline.schema import TICK_COLUMNS, TICK_TOPIC
from tickline.sinks.topic import publish
from tickline.streaming.conf import state_partitions
from tickline.streaming.once import once
from tickline.sources.provider import CallableQuoteProvider, TableQuoteProvider, active_symbols

#: Reads a table as it is now, with the files that came since it was last read.
Table = Callable[[], DataFrame]


def sweep_answers(sweep_ids: DataFrame, responses: DataFrame, watchlist: DataFrame) -> DataFrame | None:
    """One row per (poll_id, active symbol) of the given sweeps with the provider's answer.

    Responses may be logged twice.  Those of other sweeps are left out before
    repeats are removed, so only the given sweeps' responses are shuffled on.
    Sweep numbers grow with time, so their bounds spare the scan most of the
    history.
    """
    first, last = sweep_ids.agg(F.min("poll_id"), F.max("poll_id")).first()
    if first is None:
        return None
    mine = responses.where(F.col("poll_id").between(first, last)).join(sweep_ids.select("poll_id").distinct(), "poll_id", "left_semi").dropDuplicates(["response_id"])
    sweeps = sweep_instants(mine)
    bounds = day_bounds(sweeps)
    if bounds is None:
        return None
    wanted = active_per_sweep(sweeps, watchlist, *bounds)
    return TableQuoteProvider(mine).sweep(wanted)


def answers_to_messages(answers: DataFrame) -> DataFrame:
    """Successful answers as keyed JSON messages (``key``, ``value``)."""
    ok = answers.where(F.col("error").isNull())
    ticks = ok.select(
        F.col("observed_at").alias("time"), "symbol",
        F.col("last_price").alias("price"), F.col("last_volume").alias("volume"),
        F.col("day_high").alias("high"), F.col("day_low").alias("low"),
        F.col("year_change").alias("change_52w"),
    )
    return ticks.select(F.col("symbol").cast("binary").alias("key"), encode_value(*[F.col(c) for c in TICK_COLUMNS]).alias("value"))


def start_sweep_stream(polls_stream: DataFrame, responses: Table, watchlist: Table, checkpoint: str,
                       handle: Callable[[DataFrame, int], None], trigger: dict | None = None,
                       name: str | None = None, partitions: int | None = None) -> StreamingQuery:
    """Run ``handle(answers, batch_id)`` for the sweeps of each micro-batch.

    A sweep's rows may come in several micro-batches and in any order; it is
    handled once, in the first of them.  Responses and watchlist are read afresh
    each time, so sweeps and entries that arrive while the stream runs count.
    """
    def on_batch(sweeps: DataFrame, batch_id: int) -> None:
        answers = sweep_answers(sweeps.select(F.col("offset").alias("poll_id")), responses(), watchlist())
        if answers is not None:
            handle(answers, batch_id)

    # sweep ids are noted like the offsets of a topic
    sweeps = polls_stream.select(F.lit("sweeps").alias("topic"), F.lit(0).alias("partition"), F.col("poll_id").alias("offset"))
    w = sweeps.writeStream.foreachBatch(once(f"{checkpoint}/handled", on_batch)).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    with state_partitions(polls_stream.sparkSession, partitions):
        return w.trigger(**(trigger or {"availableNow": True})).start()


def start_producer(polls_stream: DataFrame, responses: Table, watchlist: Table, topic_target: str,
                   checkpoint: str, topic: str = TICK_TOPIC, format: str = "parquet",
                   trigger: dict | None = None, sequence_base: int = 0, name: str | None = None,
                   partitions: int | None = None) -> StreamingQuery:
    """Start the producer; offline, each micro-batch publishes under its own write sequence."""

    def publish_batch(answers: DataFrame, batch_id: int) -> None:
        publish(answers_to_messages(answers), topic_target, topic, format=format, sequence=sequence_base + batch_id)

    return start_sweep_stream(polls_stream, responses, watchlist, checkpoint, publish_batch, trigger, name, partitions)


def start_live_producer(spark: SparkSession, watchlist: DataFrame, provider: CallableQuoteProvider, topic_target: str,
                        checkpoint: str, topic: str = TICK_TOPIC, format: str = "parquet",
                        interval: str = "60 seconds", trigger: dict | None = None,
                        clock: Callable[[], datetime] = lambda: datetime.now(timezone.utc)) -> StreamingQuery:
    """Poll live quotes: one sweep per micro-batch of a one-row rate source, every ``interval``.

    Each sweep fetches the symbols active on the watchlist at that moment
    through ``provider`` on the executors and publishes the successful
    quotes in the same job, under the micro-batch id as write sequence.
    """
    pacing = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()

    def sweep(_: DataFrame, batch_id: int) -> None:
        at = clock()
        answers = provider.snapshot(active_symbols(watchlist, at).select("symbol"), at)
        publish(answers_to_messages(answers), topic_target, topic, format=format, sequence=batch_id)

    w = pacing.writeStream.foreachBatch(sweep).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"processingTime": interval})).start()
