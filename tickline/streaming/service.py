"""The poll-to-store service: one store, one producer, one consumer.

The store is set up once, then the producer (watchlist sweeps -> topic)
and the consumer (topic -> store) start as two streaming queries that only
meet through the topic.  Both handles go back to the caller, so a query
that died is visible instead of being hidden behind the one still running.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickline.schema import TICK_TOPIC
from tickline.sinks import fs
from tickline.sinks.store import TickStore, ensure_tick_table
from tickline.sources.topic import subscribe
from tickline.streaming.ingest import IngestOptions, start_ingest
from tickline.streaming.producer import Table, start_producer


@dataclass
class Service:
    store: TickStore
    producer: StreamingQuery
    consumer: StreamingQuery

    def dead(self) -> list[tuple[str, Exception]]:
        """Queries that stopped with an error."""
        out = []
        for name, q in (("producer", self.producer), ("consumer", self.consumer)):
            exc = q.exception()
            if exc is not None:
                out.append((name, exc))
        return out

    def drain(self) -> None:
        """Wait for the producer to finish its sweeps, let the consumer catch up, then stop it.

        Raises the first query failure.
        """
        self.producer.awaitTermination()
        self.consumer.processAllAvailable()
        self.consumer.stop()
        for _, exc in self.dead():
            raise exc

    def stop(self) -> None:
        for q in (self.producer, self.consumer):
            if q.isActive:
                q.stop()


def start_service(spark: SparkSession, polls_stream: DataFrame, responses: Table, watchlist: Table,
                  store_path: str, topic_path: str, work: str, quarantine_path: str,
                  producer_trigger: dict | None = None, consumer_trigger: dict | None = None,
                  partitions: int | None = None) -> Service:
    """Set up the store, start producer and consumer, and return both handles."""
    store = ensure_tick_table(spark, store_path)
    fs.mkdirs(spark, topic_path)
    producer = start_producer(polls_stream, responses, watchlist, topic_path, f"{work}/producer-checkpoint",
                              trigger=producer_trigger, name=f"producer-{uuid.uuid4().hex[:8]}", partitions=partitions)
    records = subscribe(spark, topic_path, TICK_TOPIC)
    consumer = start_ingest(records, store, f"{work}/consumer-checkpoint", IngestOptions(
        mode="quarantine", quarantine_path=quarantine_path,
        trigger=consumer_trigger or {"processingTime": "1 second"}, query_name=f"consumer-{uuid.uuid4().hex[:8]}",
        state_partitions=partitions,
    ))
    return Service(store, producer, consumer)
