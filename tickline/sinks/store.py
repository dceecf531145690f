"""The chunked tick store: Parquet partitioned by time chunk, sorted by symbol and time.

Layout under the store's folder::

    chunk=YYYY-MM-DD/commit=<name>/part-*.parquet   tick rows
    _tickstore/manifest-<version>.json              table metadata

``chunk`` is the first day of the tick's ``chunk_days``-wide time range
(aligned to 1970-01-01, UTC), so a time-bounded read prunes whole folders.
``commit`` names the write that produced the files.  Every write replaces
only the (chunk, commit) folders it produces, so replaying a write (a
micro-batch after a crash) rewrites its own output instead of adding
copies, while different writes never touch each other.  Within a chunk,
files are range-partitioned and sorted by symbol, then time descending,
which lets Parquet row-group statistics skip data on symbol and time.

The manifest is versioned; a new version is written next to the old one
and renamed into place, so readers switch atomically.  It records the
chunk width (readers must use the writer's), the streaming checkpoint the
store is bound to, the retention floor, and commits hidden from readers.
Retention and compaction only change what the manifest shows: files are
never deleted by this module.  A store has one writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickline.functions.timefn import DEFAULT_CHUNK_DAYS, chunk_of, hour_start
from tickline.schema import MEASURES, TICK_COLUMNS
from tickline.sinks import fs

META_DIR = "_tickstore"
#: Digits of the batch id in a micro-batch commit name ``<token>-<batch id>``.
BATCH_DIGITS = 12
STREAM_COMMIT = re.compile(r"^([0-9a-f]{12})-(\d{%d})$" % BATCH_DIGITS)

#: Upper bound on rows per stored file; a task with more rows writes several
#: files, whose names still sort in storage order.
MAX_ROWS_PER_FILE = 4_000_000
OWNER_MARKER = "_tickstore_owner.json"

STORE_SCHEMA = T.StructType(
    [
        T.StructField("time", T.TimestampType(), True),
        T.StructField("symbol", T.StringType(), True),
        *[T.StructField(m, T.DoubleType(), True) for m in MEASURES],
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("chunk", T.DateType(), True),
        T.StructField("commit", T.StringType(), True),
    ]
)

STORED_COLUMNS = [*TICK_COLUMNS, "chunk"]

#: First part of the names of commits that hold a whole rewritten chunk.
COMPACTED, THINNED = "compact", "thin"

#: The topic record a stored tick came from, where the writer told it.
ORIGIN = ["partition", "offset"]


#: Columns that every stored tick has.
REQUIRED = ["time", "symbol"]


def _required(name: str) -> Column:
    error = F.raise_error(F.lit(f"a stored tick needs a {name}"))
    return F.coalesce(F.col(name), error.cast(STORE_SCHEMA[name].dataType)).alias(name)


class StoreError(RuntimeError):
    """A store cannot be opened or written as asked."""


class ForeignCheckpointError(StoreError):
    """The store is bound to another streaming checkpoint than the one given."""


@dataclass
class Manifest:
    version: int
    chunk_days: int
    owner_checkpoint: str | None = None
    owner_token: str | None = None
    retain_after: str | None = None
    hidden_commits: list[str] = field(default_factory=list)
    hidden_parts: list[str] = field(default_factory=list)
    hidden_batches: list[list[str]] = field(default_factory=list)


def chunk_date(d: date, days: int = DEFAULT_CHUNK_DAYS) -> date:
    """First day of the chunk holding date ``d``."""
    n = (d - date(1970, 1, 1)).days
    return d - timedelta(days=n % days)


def instant_date(t: datetime) -> date:
    """UTC date of an instant (naive datetimes are taken as UTC)."""
    if t.tzinfo is not None:
        t = t.astimezone(timezone.utc)
    return t.date()


def cluster_by_symbol_time(ticks: DataFrame, ranges: int | None = None) -> DataFrame:
    """Order rows for storage: range-partitioned and sorted by chunk, symbol, time descending.

    Range partitioning samples the keys, so a symbol with many ticks is
    split over several tasks (each a contiguous stretch of its time range)
    instead of landing in one.  The number of ranges is ``ranges`` or the
    session's shuffle partition count, which adaptive execution lowers when ranges
    come out small.  Each task writes its rows of a chunk to files named in
    task order, so reading a chunk's files in name order gives the stored
    order.
    """
    order = [F.col("chunk"), F.col("symbol"), F.col("time").desc()]
    return ticks.repartitionByRange(*([ranges] if ranges else []), *order).sortWithinPartitions(*order)


def last_of_each_hour(ticks: DataFrame) -> DataFrame:
    """Each symbol's latest stored row of every UTC hour, unchanged; the largest measures win among equal times."""
    latest = F.max(F.struct("time", *MEASURES, "batch_id", *ORIGIN)).alias("t")
    return ticks.groupBy("symbol", hour_start("time").alias("hour")).agg(latest).select("symbol", "t.*")


class TickStore:
    """A chunked tick store in a folder."""

    def __init__(self, spark: SparkSession, path: str, manifest: Manifest):
        self.spark = spark
        self.path = path.rstrip("/")
        self.manifest = manifest

    # -- metadata -------------------------------------------------------
    @property
    def chunk_days(self) -> int:
        return self.manifest.chunk_days

    @staticmethod
    def _meta(path: str) -> str:
        return f"{path.rstrip('/')}/{META_DIR}"

    @staticmethod
    def load_manifest(spark: SparkSession, path: str) -> Manifest | None:
        names = [n for n in fs.list_names(spark, TickStore._meta(path)) if n.startswith("manifest-") and n.endswith(".json")]
        if not names:
            return None
        latest = max(names)
        return Manifest(**json.loads(fs.read_text(spark, f"{TickStore._meta(path)}/{latest}")))

    def _commit_manifest(self, **changes) -> None:
        current = TickStore.load_manifest(self.spark, self.path)
        base = current or self.manifest
        nxt = Manifest(**{**asdict(base), **changes, "version": base.version + 1})
        fs.write_text_new(self.spark, f"{self._meta(self.path)}/manifest-{nxt.version:010d}.json", json.dumps(asdict(nxt)))
        self.manifest = nxt

    def refresh(self) -> TickStore:
        m = TickStore.load_manifest(self.spark, self.path)
        if m is not None:
            self.manifest = m
        return self

    # -- reading --------------------------------------------------------
    def visible(self) -> Column:
        """Predicate over partition columns selecting what readers see."""
        m = self.manifest
        keep = F.lit(True)
        if m.retain_after:
            keep = keep & (F.col("chunk") > F.lit(date.fromisoformat(m.retain_after)))
        if m.hidden_commits:
            keep = keep & ~F.col("commit").isin(m.hidden_commits)
        if m.hidden_parts:
            part = F.concat(F.col("chunk").cast("string"), F.lit("/"), F.col("commit"))
            keep = keep & ~part.isin(m.hidden_parts)
        for chunk, token, last in m.hidden_batches:
            prefix = f"{token}-"
            batch = F.substring(F.col("commit"), len(prefix) + 1, BATCH_DIGITS)
            replaced = ((F.col("chunk") == F.lit(date.fromisoformat(chunk))) & F.col("commit").startswith(prefix)
                        & (F.length("commit") == len(prefix) + BATCH_DIGITS) & (batch <= F.lit(last)))
            keep = keep & ~replaced
        return keep

    def read(self, with_commit: bool = False, with_origin: bool = False) -> DataFrame:
        """Every visible stored row with ``chunk`` and ``batch_id`` (and ``commit``, or the record it came from, when asked)."""
        self.refresh()
        df = self.spark.read.schema(STORE_SCHEMA).parquet(self.path).where(self.visible())
        return df.select(*STORED_COLUMNS, "batch_id", *(["commit"] if with_commit else []), *(ORIGIN if with_origin else []))

    def as_view(self, name: str) -> None:
        """Register the visible rows as a temporary view for SQL.

        The view reads through the manifest, so hidden and dropped chunks stay
        out of it, and a ``chunk`` predicate in SQL still prunes folders.
        """
        self.read().createOrReplaceTempView(name)

    def range_scan(self, start: datetime, end: datetime, symbols: list[str] | None = None,
                   newest_first: bool = True) -> DataFrame:
        """Stored ticks with start <= time < end (and symbol in ``symbols``), newest first.

        The chunk bounds of the range are derived here as literals, so the
        scan lists and reads only the chunk folders that can hold such
        ticks; the symbol and time predicates reach Parquet as pushed
        filters.
        """
        first = chunk_date(instant_date(start), self.chunk_days)
        last = chunk_date(instant_date(end - timedelta(microseconds=1)), self.chunk_days)
        df = self.read().where((F.col("chunk") >= F.lit(first)) & (F.col("chunk") <= F.lit(last)))
        df = df.where((F.col("time") >= F.lit(start)) & (F.col("time") < F.lit(end)))
        if symbols is not None:
            df = df.where(F.col("symbol").isin(list(symbols)))
        return df.orderBy(F.col("time").desc()) if newest_first else df

    # -- writing --------------------------------------------------------
    def write(self, ticks: DataFrame, commit: str | None = None, ranges: int | None = None) -> str:
        """Write tick rows (tick columns, optional ``batch_id`` and record) under one commit; returns its name.

        The rows' chunks are derived from their own time, so a tick weeks
        late goes to the chunk of its time.  A tick without time or symbol
        fails the write.  Rewriting the same commit replaces exactly the folders
        that commit produced.  ``ranges`` sets the number of writing tasks, for
        inputs that the session's shuffle partitions would cut too coarsely.
        """
        name = commit or f"bulk-{uuid.uuid4().hex[:12]}"
        batch = F.col("batch_id").cast("bigint") if "batch_id" in ticks.columns else F.lit(None).cast("bigint")
        required = [_required(c) if c in REQUIRED else F.col(c) for c in TICK_COLUMNS]
        origin = [c for c in ORIGIN if c in ticks.columns]
        rows = ticks.select(*required, batch.alias("batch_id"), *origin).withColumns(
            {"chunk": chunk_of("time", self.chunk_days), "commit": F.lit(name)})
        # a micro-batch has a session of its own
        ticks.sparkSession.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        (cluster_by_symbol_time(rows, ranges).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("maxRecordsPerFile", MAX_ROWS_PER_FILE).partitionBy("chunk", "commit").parquet(self.path))
        return name

    # -- ownership ------------------------------------------------------
    def bind(self, checkpoint: str) -> str:
        """Tie the store to one streaming checkpoint and return the binding's token.

        A stream writes its micro-batches under commits named from this
        token and its batch ids.  Batch ids restart from 0 with a new
        checkpoint, so a store already bound to another checkpoint (or to a
        checkpoint folder that was replaced) is refused before anything is
        written.
        """
        marker = f"{checkpoint.rstrip('/')}/{OWNER_MARKER}"
        m = self.refresh().manifest
        if m.owner_token is None:
            if fs.exists(self.spark, marker):
                # a bind that stopped between its two writes left the marker; adopt it if it names this store
                found = json.loads(fs.read_text(self.spark, marker))
                if found.get("store") != self.path:
                    raise ForeignCheckpointError(f"checkpoint {checkpoint} is bound to store {found.get('store')}")
                token = found["token"]
            else:
                token = uuid.uuid4().hex[:12]
                fs.write_text_new(self.spark, marker, json.dumps({"store": self.path, "token": token}))
            self._commit_manifest(owner_checkpoint=checkpoint, owner_token=token)
            return token
        if m.owner_checkpoint != checkpoint:
            raise ForeignCheckpointError(
                f"store {self.path} belongs to checkpoint {m.owner_checkpoint}, not {checkpoint}")
        if not fs.exists(self.spark, marker) or json.loads(fs.read_text(self.spark, marker)).get("token") != m.owner_token:
            raise ForeignCheckpointError(f"checkpoint {checkpoint} was replaced since store {self.path} was bound to it")
        return m.owner_token

    # -- retention and compaction ----------------------------------------
    def drop_chunks_before(self, cutoff: datetime) -> None:
        """Retention: stop showing chunks whose whole time range precedes the cutoff's UTC day.

        A chunk is dropped when chunk + chunk_days <= date(cutoff); a chunk
        holding the cutoff stays whole, newer chunks are untouched.
        """
        floor = instant_date(cutoff) - timedelta(days=self.chunk_days)
        current = self.manifest.retain_after
        if current is None or date.fromisoformat(current) < floor:
            self._commit_manifest(retain_after=floor.isoformat())

    def compact(self, closed_before: datetime | date) -> list[date]:
        """Rewrite closed chunks (chunk + chunk_days <= closed_before) into one sorted commit each.

        No row changes.  Chunks that gained nothing since they were last
        compacted or thinned stay as they are.
        """
        return self._rewrite_closed(closed_before, COMPACTED, (COMPACTED, THINNED), lambda rows: rows)

    def thin(self, ended_before: datetime | date) -> list[date]:
        """Keep only each symbol's last tick per UTC hour in closed chunks (chunk + chunk_days <= ended_before).

        A day's last tick always stays.  Chunks that gained nothing since they were
        last thinned are left alone; late ticks are thinned by the next run.
        """
        return self._rewrite_closed(ended_before, THINNED, (THINNED,), last_of_each_hour)

    def _rewrite_closed(self, closed_before: datetime | date, kind: str, done: tuple[str, ...],
                        shape: Callable[[DataFrame], DataFrame]) -> list[date]:
        """Replace the rows of each closed chunk by what ``shape`` makes of them, in one commit of a ``kind``.

        A chunk that consists of one commit of a kind in ``done`` needs nothing.
        The driver learns one name per chunk and stream binding, however many
        micro-batches wrote there.

        The new commit is hidden while it is written; one manifest version
        then shows it and hides the commits it replaces, so readers never
        see a chunk missing or doubled.  Open chunks are untouched.
        """
        limit = closed_before if isinstance(closed_before, date) and not isinstance(closed_before, datetime) else instant_date(closed_before)
        last_closed = limit - timedelta(days=self.chunk_days)
        rows = self.read(with_commit=True, with_origin=True).where(F.col("chunk") <= F.lit(last_closed))
        binding = F.when(F.col("commit").rlike(STREAM_COMMIT.pattern), F.substring_index("commit", "-", 1)).otherwise(F.col("commit"))
        newest = rows.groupBy("chunk", binding.alias("binding")).agg(F.max("commit").alias("commit"))
        changed = newest.groupBy("chunk").agg(F.collect_list("commit").alias("commits")).where(
            (F.size("commits") > 1) | ~F.substring_index(F.col("commits")[0], "-", 1).isin(*done))
        found = changed.collect()
        replaced = [f"{r['chunk'].isoformat()}/{commit}" for r in found for commit in r["commits"]]
        if not replaced:
            return []
        rows = rows.where(F.col("chunk").isin([r["chunk"] for r in found]))
        name = f"{kind}-{uuid.uuid4().hex[:12]}"
        self._commit_manifest(hidden_commits=[*self.manifest.hidden_commits, name])
        self.write(shape(rows.drop("commit", "chunk")), commit=name)
        parts, ranges = _hidden_entries(replaced)
        self._commit_manifest(
            hidden_commits=[c for c in self.manifest.hidden_commits if c != name],
            hidden_parts=[*self.manifest.hidden_parts, *parts],
            hidden_batches=[*self.manifest.hidden_batches, *ranges],
        )
        return sorted({date.fromisoformat(p.split("/")[0]) for p in replaced})


def _hidden_entries(replaced: list[str]) -> tuple[list[str], list[list[str]]]:
    """Manifest entries hiding replaced (chunk, commit) folders.

    Micro-batch commits (``<token>-<batch id>``) of one binding in one chunk
    collapse into a single "batches up to N" entry, so the manifest grows
    with chunks and bindings, not with micro-batches; a later batch of the
    same binding (a late tick) stays visible.  Other commits are listed.
    """
    parts: list[str] = []
    last: dict[tuple[str, str], str] = {}
    for p in replaced:
        chunk, commit = p.split("/", 1)
        m = STREAM_COMMIT.match(commit)
        if m:
            key = (chunk, m.group(1))
            last[key] = max(last.get(key, m.group(2)), m.group(2))
        else:
            parts.append(p)
    return parts, [[c, t, b] for (c, t), b in sorted(last.items())]


def ensure_tick_table(spark: SparkSession, path: str, chunk_days: int = DEFAULT_CHUNK_DAYS) -> TickStore:
    """Open the store at ``path``, creating it empty if absent.

    An existing store and its rows are left alone; its recorded chunk
    width must match.  Failures are raised, never swallowed.
    """
    m = TickStore.load_manifest(spark, path)
    if m is None:
        m = Manifest(version=1, chunk_days=chunk_days)
        try:
            fs.write_text_new(spark, f"{TickStore._meta(path)}/manifest-{m.version:010d}.json", json.dumps(asdict(m)))
        except FileExistsError:
            m = TickStore.load_manifest(spark, path)
    if m.chunk_days != chunk_days:
        raise StoreError(f"store {path} uses {m.chunk_days}-day chunks, not {chunk_days}")
    return TickStore(spark, path, m)


def open_store(spark: SparkSession, path: str) -> TickStore:
    """Open an existing store with the chunk width it was written with."""
    m = TickStore.load_manifest(spark, path)
    if m is None:
        raise StoreError(f"no tick store at {path}")
    return TickStore(spark, path, m)
