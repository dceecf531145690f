"""Quote providers: who answers "what is the quote of symbol s now?".

Two providers share one output shape (``QUOTE_COLUMNS``):

* ``TableQuoteProvider`` answers from a table of recorded provider
  responses.  A snapshot is a join, so it scales with the watchlist and the
  response history and stays on the JVM.
* ``CallableQuoteProvider`` calls a user function per symbol inside
  ``mapInArrow`` on the executors, for live fetches.  The watchlist is
  hash-partitioned so that at most ``parallelism`` tasks call the service
  at once; an exception for one symbol fills that row's ``error`` and
  leaves the other symbols alone.

Symbols are free text and compared exactly: case and white space matter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.schema import QUOTE_POLL_SCHEMA

#: Columns of one answer, after the symbol.
QUOTE_FIELDS = ["observed_at", "last_price", "last_volume", "day_high", "day_low", "year_change", "error"]
QUOTE_COLUMNS = ["symbol", *QUOTE_FIELDS]

#: Error text for a symbol the provider had no answer for.
UNAVAILABLE = "unavailable"


def is_active(at: datetime | F.Column) -> F.Column:
    """True for watchlist entries active at ``at``: added at or before it, not removed by then."""
    t = at if isinstance(at, F.Column) else F.lit(at)
    return (F.col("added_at") <= t) & (F.col("removed_at").isNull() | (F.col("removed_at") > t))


def active_symbols(watchlist: DataFrame, at: datetime) -> DataFrame:
    """Distinct symbols of entries active at ``at``, with their sorted lists and entry count."""
    active = watchlist.where(is_active(at))
    return active.groupBy("symbol").agg(
        F.array_sort(F.collect_set("list_name")).alias("lists"),
        F.count(F.lit(1)).alias("entries"),
    )


def _unavailable(answered: DataFrame) -> DataFrame:
    missing = F.col("observed_at").isNull() & F.col("error").isNull()
    return answered.withColumn("error", F.when(missing, F.lit(UNAVAILABLE)).otherwise(F.col("error")))


class TableQuoteProvider:
    """Answers from recorded responses (``quote_polls`` columns), one response per ``response_id``."""

    def __init__(self, responses: DataFrame):
        self.responses = responses

    def snapshot(self, symbols: DataFrame, at: datetime) -> DataFrame:
        """For each symbol, its latest response at or before ``at`` (ties: largest response_id)."""
        seen = self.responses.where(F.col("observed_at") <= F.lit(at))
        best = seen.groupBy("symbol").agg(
            F.max(F.struct("observed_at", "response_id", *QUOTE_FIELDS[1:])).alias("r")
        ).select("symbol", *[F.col(f"r.{c}").alias(c) for c in QUOTE_FIELDS])
        return _unavailable(symbols.select("symbol").join(best, "symbol", "left")).select(*QUOTE_COLUMNS)

    def sweep(self, wanted: DataFrame) -> DataFrame:
        """Answers for (poll_id, symbol) pairs: that sweep's response (several: smallest response_id)."""
        best = self.responses.groupBy("poll_id", "symbol").agg(
            F.min(F.struct("response_id", *QUOTE_FIELDS)).alias("r")
        ).select("poll_id", "symbol", *[F.col(f"r.{c}").alias(c) for c in QUOTE_FIELDS])
        answered = wanted.select("poll_id", "symbol").join(best, ["poll_id", "symbol"], "left")
        return _unavailable(answered).select("poll_id", *QUOTE_COLUMNS)


Fetch = Callable[[str], dict]
"""A live fetch: symbol -> dict with any of ``last_price``, ``last_volume``,
``day_high``, ``day_low`` and ``year_change``; raises on failure."""


class CallableQuoteProvider:
    """Fetches each symbol with a user function on the executors."""

    def __init__(self, fetch: Fetch, parallelism: int = 8,
                 clock: Callable[[], datetime] = lambda: datetime.now(timezone.utc)):
        self.fetch = fetch
        self.parallelism = parallelism
        self.clock = clock

    def snapshot(self, symbols: DataFrame, at: datetime | None = None) -> DataFrame:
        """Fetch every symbol once; ``observed_at`` is read per symbol before its fetch."""
        fetch, clock = self.fetch, self.clock
        out_schema = QUOTE_POLL_SCHEMA[2:]
        arrow_schema = pa.schema(
            [pa.field("symbol", pa.string()), pa.field("observed_at", pa.timestamp("us", tz="UTC"))]
            + [pa.field(c, pa.float64()) for c in QUOTE_FIELDS[1:-1]]
            + [pa.field("error", pa.string())]
        )

        def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for symbol in batch.column("symbol").to_pylist():
                    observed = clock()
                    try:
                        q = fetch(symbol) or {}
                        rows.append({"symbol": symbol, "observed_at": observed,
                                     **{c: _as_float(q.get(c)) for c in QUOTE_FIELDS[1:-1]}, "error": None})
                    except Exception as exc:
                        rows.append({"symbol": symbol, "observed_at": observed, "error": str(exc) or type(exc).__name__})
                yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

        spread = symbols.select("symbol").repartition(self.parallelism, "symbol")
        fetched = spread.mapInArrow(fetch_batches, out_schema)
        failed = F.col("error").isNotNull()
        nulls = {c: F.when(~failed, F.col(c)) for c in QUOTE_FIELDS[1:-1]}
        return fetched.select("symbol", "observed_at", *[nulls[c].alias(c) for c in QUOTE_FIELDS[1:-1]], "error")


def _as_float(v: object) -> float | None:
    return None if v is None else float(v)
