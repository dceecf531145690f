"""The consumer: stream topic records into the chunked tick store.

One Structured Streaming query reads records with a fixed schema from the
earliest offset, decodes, conforms and gives every record a reject reason
(narrow work on the executors), and hands each micro-batch to a sink that runs
on the driver but moves no rows through it.  The sink first leaves out copies
the connector delivered before (see ``tickline.streaming.once``).  Decoding
comes earlier so that this shuffles tick columns, and raw payloads only of
records that will be quarantined.

1. an empty micro-batch writes nothing;
2. mode ``fail``: any rejected record raises before anything is written,
   which stops the query and reaches the caller; mode ``quarantine``:
   rejected records go, with their reason, to a quarantine table and the
   rest are stored;
3. accepted ticks are written to the store under a commit named after the
   store binding and the batch id, so a batch replayed after a crash
   overwrites its own output and each record is stored once.

Real duplicates (the same payload sent twice, at different offsets) are
different records and are both stored.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickline.operators.messages import validate_ticks, with_reject_reason
from tickline.schema import TICK_COLUMNS
from tickline.sinks.store import BATCH_DIGITS, TickStore
from tickline.streaming.conf import PROGRESS_KEPT, state_partitions
from tickline.streaming.once import once


@dataclass
class IngestOptions:
    mode: str = "fail"
    quarantine_path: str | None = None
    trigger: dict | None = None
    query_name: str | None = None
    progress_kept: int = 10_000
    after_write: Callable[[int], None] | None = None
    state_partitions: int | None = None


#: Name of the per-batch metrics the consumer reports in its progress.
OBSERVED = "ingest_counts"


def checked_records(records: DataFrame) -> DataFrame:
    """Records with their tick columns and reject reason; the raw payload is kept for rejected ones only."""
    checked = with_reject_reason(records)
    payload = F.when(F.col("reject_reason").isNotNull(), F.col("value")).alias("value")
    return checked.select("topic", "partition", "offset", "timestamp", *TICK_COLUMNS, "reject_reason", payload)


def observed(checked: DataFrame) -> DataFrame:
    """Attach live per-batch counts (delivered records, rejected ones) to the stream's progress."""
    return checked.observe(
        OBSERVED,
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("reject_reason").isNotNull(), F.lit(1))).alias("rejected"),
    )


def batch_commit(token: str, batch_id: int) -> str:
    """Commit name of one micro-batch of one store binding: the binding token and the zero-padded batch id."""
    return f"{token}-{batch_id:0{BATCH_DIGITS}d}"


def make_batch_sink(store: TickStore, token: str, opts: IngestOptions) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function that validates and stores one micro-batch."""
    if opts.mode not in ("fail", "quarantine"):
        raise ValueError(f"mode must be 'fail' or 'quarantine', not {opts.mode!r}")
    if opts.mode == "quarantine" and not opts.quarantine_path:
        raise ValueError("mode 'quarantine' needs a quarantine_path")

    def sink(checked: DataFrame, batch_id: int) -> None:
        if checked.isEmpty():
            return
        accepted, rejected = validate_ticks(checked, opts.mode, f"batch {batch_id}")
        if opts.mode == "quarantine":
            commit = batch_commit(token, batch_id)
            (rejected.select("partition", "offset", "value", "reject_reason", F.lit(commit).alias("commit"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("commit").parquet(opts.quarantine_path))
        store.write(accepted.select(*TICK_COLUMNS, F.lit(batch_id).alias("batch_id")),
                    commit=batch_commit(token, batch_id))
        if opts.after_write is not None:
            opts.after_write(batch_id)

    return sink


def start_ingest(records: DataFrame, store: TickStore, checkpoint: str, opts: IngestOptions | None = None) -> StreamingQuery:
    """Start the consumer over a streaming DataFrame of topic records.

    The store is bound to ``checkpoint`` first; a store bound to another
    checkpoint is refused before the query starts.
    """
    opts = opts or IngestOptions()
    token = store.bind(checkpoint)
    sink = once(f"{checkpoint}/handled", make_batch_sink(store, token, opts))
    writer = observed(checked_records(records)).writeStream.foreachBatch(sink)
    writer = writer.option("checkpointLocation", checkpoint).outputMode("append")
    if opts.query_name:
        writer = writer.queryName(opts.query_name)
    writer = writer.trigger(**(opts.trigger or {"availableNow": True}))
    # read whenever a micro-batch ends, so it has to last as long as the query
    records.sparkSession.conf.set(PROGRESS_KEPT, str(opts.progress_kept))
    with state_partitions(records.sparkSession, opts.state_partitions):
        return writer.start()


def read_quarantine(store_spark, path: str) -> DataFrame:
    """Rejected records written by mode ``quarantine``: partition, offset, raw value, reason."""
    schema = "partition int, offset bigint, value binary, reject_reason string"
    return store_spark.read.schema(schema).parquet(path).select("partition", "offset", "value", "reject_reason")


def start_jdbc_ingest(records: DataFrame, url: str, table: str, checkpoint: str, quarantine_path: str,
                      query_id: str, properties: dict[str, str] | None = None,
                      trigger: dict | None = None) -> StreamingQuery:
    """The consumer into a relational table: quarantine rejects, publish each batch atomically.

    Each micro-batch's accepted ticks go through ``atomic_batch_append`` under
    ``(query_id, batch_id)``, so a batch replayed after a restart finds
    itself in the ledger and adds nothing.
    """
    from tickline.sinks.jdbc import TICK_INDEX_DDL, atomic_batch_append, ensure_jdbc_table

    ensure_jdbc_table(records.sparkSession, url, table, properties, index_ddl=TICK_INDEX_DDL)

    def sink(checked: DataFrame, batch_id: int) -> None:
        if checked.isEmpty():
            return
        commit = batch_commit(query_id, batch_id)
        (checked.where(F.col("reject_reason").isNotNull())
         .select("partition", "offset", "value", "reject_reason", F.lit(commit).alias("commit"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("commit")
         .parquet(quarantine_path))
        accepted = checked.where(F.col("reject_reason").isNull()).select(*TICK_COLUMNS)
        atomic_batch_append(accepted, url, table, query_id, batch_id, properties)

    writer = observed(checked_records(records)).writeStream.foreachBatch(once(f"{checkpoint}/handled", sink))
    writer = writer.option("checkpointLocation", checkpoint).outputMode("append")
    return writer.trigger(**(trigger or {"availableNow": True})).start()
