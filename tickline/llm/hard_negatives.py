"""Hard negatives: vectors of another label that are nearly as close to an anchor as its positives.

Candidates are laid out along a Hilbert curve and stored in Parquet as blocks of
neighbouring vectors, each with a zone map: the smallest and largest value in
every dimension.  From a zone map, interval arithmetic gives the range that all
scores between an anchor and the block must lie in.  An anchor reads a block only
if that range meets one of its score windows and can still improve on what the
window holds.

Anchors are the query set.  They go through the driver in groups of bounded size,
and each group is compared with all blocks.  Scores are exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.llm.tables import stored
from tickline.session import run_folder

#: Vectors in one block, anchors compared at a time, and bytes of anchors sent to every task at once.
BLOCK_ROWS, CHUNK, GROUP_BYTES = 4096, 64, 16 << 20
#: Length of a place on the curve; dimensions beyond these do not order vectors.
CURVE_BITS = 64
#: What vectors are multiplied by before they are rounded down.
SCALE = 256

LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
BLOCK_SCHEMA = "ids binary, labels binary, vectors binary, low binary, high binary"


def hilbert_places(cells: np.ndarray, bits: int) -> list[bytes]:
    """The place of each row of ``cells`` on the Hilbert curve through a grid of ``bits`` bits a dimension."""
    x = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in range(len(x)):
            turned = (x[axis] >> bit & 1).astype(bool)
            swapped = np.where(turned, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(turned, below, swapped)
            x[axis] ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)
    last = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        last ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= last
    planes = np.stack([x >> bit & 1 for bit in range(bits - 1, -1, -1)])
    packed = np.packbits(planes.transpose(2, 0, 1).reshape(len(cells), -1).astype(np.uint8), axis=1)
    return [row.tobytes() for row in packed]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of two arrays of whole numbers, in the quickest type that keeps them exact.

    Products beyond 64 bits become the nearest number of 64 bits.
    """
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    for bits, kind in ((24, np.float32), (53, np.float64), (62, np.int64)):
        if largest < 2.0**bits:
            return a.astype(kind) @ b.astype(kind).T
    whole = lambda x: np.array([[int(v) for v in row] for row in x], dtype=object).reshape(x.shape)
    return np.clip(whole(a) @ whole(b).T, LOWEST + 1, HIGHEST).astype(np.int64)


@dataclass
class Windows:
    """Score windows of a group of anchors: whose they are, and the scores they take."""

    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray


class Best:
    """The ``k`` best scores of each window; equal ones are ordered by id."""

    def __init__(self, windows: int, k: int):
        self.k, self.least = k, np.full(windows, LOWEST)
        self.window, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, window: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        window, score, ids = (np.concatenate(pair) for pair in ((self.window, window), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, window))
        nth = np.arange(len(order)) - np.searchsorted(window[order], window[order])
        order = order[nth < self.k]
        self.window, self.score, self.id = window[order], score[order], ids[order]
        full = nth[nth < self.k] == self.k - 1
        self.least[self.window[full]] = self.score[full]


def _search(block: Block, anchors: Block, windows: Windows, same_label: bool, best: Best) -> None:
    """Add a block's vectors to the windows that they fall into."""
    least, most = block.score_range(anchors.vectors)
    open_ = (most[windows.anchor] >= np.maximum(windows.low, best.least)) & (least[windows.anchor] <= windows.high)
    for first in range(0, len(anchors.ids), CHUNK):
        mine = np.flatnonzero(open_ & (windows.anchor >= first) & (windows.anchor < first + CHUNK))
        if not len(mine):
            continue
        reading, of = np.unique(windows.anchor[mine], return_inverse=True)
        scores = exact_products(anchors.vectors[reading], block.vectors)
        fits = (anchors.labels[reading, None] == block.labels) == same_label
        fits &= anchors.ids[reading, None] != block.ids
        score = scores[of]
        fits = fits[of] & (score >= np.maximum(windows.low, best.least)[mine, None]) & (score <= windows.high[mine, None])
        if np.count_nonzero(fits) > 4 * best.k * len(mine) and score.shape[1] > best.k:
            # at first everything fits, so look for each window's best before sorting
            bar = np.partition(np.where(fits, score, -np.inf), -best.k, axis=1)[:, -best.k, None]
            fits &= score >= bar
        window, place = np.nonzero(fits)
        best.add(mine[window], score[window, place].astype(np.int64), block.ids[place])


@dataclass
class Block:
    """Vectors of whole numbers with their ids and labels, and the range of every dimension."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def read(cls, row: dict[str, bytes], kind: str) -> Block:
        ids, labels = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int64)
        vectors = np.frombuffer(row["vectors"], kind).reshape(len(ids), -1)
        return cls(ids, labels, vectors, np.frombuffer(row["low"], np.float64), np.frombuffer(row["high"], np.float64))

    def score_range(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of the inner product of each of ``vectors`` with anything in this block."""
        up, down = np.maximum(vectors, 0).astype(float), np.minimum(vectors, 0).astype(float)
        least, most = up @ self.low + down @ self.high, up @ self.high + down @ self.low
        slack = 1e-9 * (np.abs(least) + np.abs(most))  # large products are rounded
        return least - slack, most + slack


def _blocks(rows: DataFrame, kind: str, purpose: str) -> DataFrame:
    """Rows of ``place``, ``id``, ``label`` and ``vector`` along the curve, stored in blocks."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(first, BLOCK_ROWS)
                ids, labels = (part.column(c).to_numpy(zero_copy_only=False) for c in ("id", "label"))
                vectors = np.frombuffer(b"".join(part.column("vector").to_pylist()), kind).reshape(len(ids), -1)
                low, high = vectors.min(axis=0).astype(float), vectors.max(axis=0).astype(float)
                yield pa.RecordBatch.from_pydict({"ids": [ids.tobytes()], "labels": [labels.tobytes()], "vectors": [vectors.tobytes()], "low": [low.tobytes()], "high": [high.tobytes()]})

    # equal vectors are told apart by id, so that any number of them spreads over blocks
    along = rows.repartitionByRange("place", "id").sortWithinPartitions("place", "id")
    return stored(along.mapInArrow(pack, BLOCK_SCHEMA), purpose)


def _coded(vectors: DataFrame, kind: str, low: np.ndarray, high: np.ndarray) -> DataFrame:
    """Rows of ``id``, ``label``, ``anchor`` and ``values`` with whole numbers for values, and their place on the curve."""
    ordered = min(len(low), CURVE_BITS)
    bits = min(CURVE_BITS // max(ordered, 1), 16)
    width = np.where(high > low, high - low, 1)[:ordered]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, lengths = batch.column("values"), batch.column("values").value_lengths().to_numpy(zero_copy_only=False)
            whole = np.zeros((len(batch), len(low)))
            whole[np.arange(len(low)) < lengths[:, None]] = np.floor(SCALE * values.flatten().to_numpy(zero_copy_only=False).astype(float))
            share = (whole[:, :ordered] / SCALE - low[:ordered]) / width
            places = hilbert_places(np.clip(share * (1 << bits), 0, (1 << bits) - 1).astype(np.int64), bits) if ordered else [b""] * len(batch)
            coded = [row.tobytes() for row in whole.astype(kind)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "label", "anchor")), pa.array(places, pa.binary()), pa.array(coded, pa.binary())], ["id", "label", "anchor", "place", "vector"])

    return vectors.mapInArrow(code, "id long, label long, anchor boolean, place binary, vector binary")


def _best_of(blocks: DataFrame, kind: str, anchors: Block, windows: Windows, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best vectors of every window: ``window``, ``rank``, ``id`` and ``score``."""
    sent = blocks.sparkSession.sparkContext.broadcast((anchors, windows))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, windows = sent.value
        best = Best(len(windows.anchor), k)
        for batch in batches:
            for row in batch.to_pylist():
                _search(Block.read(row, kind), anchors, windows, same_label, best)
        yield pa.RecordBatch.from_pydict({"window": best.window, "id": best.id, "score": best.score})

    order = Window.partitionBy("window").orderBy(F.desc("score"), "id")
    found = blocks.mapInArrow(search, "window long, id long, score long")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _groups(anchors: DataFrame, kind: str) -> Iterator[Block]:
    """The anchors in groups of bounded size."""
    held, size = [], 0
    join = lambda blocks: Block(*(np.concatenate([getattr(b, f) for b in blocks]) for f in Block.__dataclass_fields__))
    for row in anchors.toLocalIterator():
        if held and size + len(row["vectors"]) > GROUP_BYTES:
            yield join(held)
            held, size = [], 0
        held.append(Block.read(row.asDict(), kind))
        size += len(row["vectors"])
    if held:
        yield join(held)


def mine_hard_negatives(
    vectors: DataFrame, anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90,
) -> DataFrame:
    """Hard negatives for every row that the condition ``anchor`` holds for, one row each.

    The score of two vectors is the inner product of their components times 256,
    rounded down.  Higher scores come first, then smaller keys.  An anchor's
    positives are its first rows of the same label; rows with the anchor's own key
    are never compared with it.  For each positive, the first rows of other labels
    that score between ``least_percent`` and ``most_percent`` of it are returned:
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows with a null key, label or vector, or with a null or non-finite component,
    take no part.  Shorter vectors are taken to end in zeros.  A repeated row is a
    candidate of its own.  An empty table gives no rows.
    """
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    known = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull()).where(finite)
    is_anchor = F.coalesce(anchor, F.lit(False))
    rows = known.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), is_anchor.alias("anchor"), F.col(vector).alias("values"))
    ranges = rows.select(F.posexplode("values").alias("axis", "x")).groupBy("axis").agg(F.min("x").alias("low"), F.max("x").alias("high")).orderBy("axis").collect()
    low, high = (np.array([float(r[c]) for r in ranges]) for c in ("low", "high"))
    # shorter vectors end in zeros
    low, high = np.minimum(low, 0), np.maximum(high, 0)
    kind = "<f4" if SCALE * max(-low.min(initial=0), high.max(initial=0)) < 2**24 - 1 else "<f8"
    coded = stored(_coded(rows, kind, low, high), "coded-vectors")
    blocks = _blocks(coded, kind, "vector-blocks")
    anchors = _blocks(coded.where("anchor").dropDuplicates(["id"]), kind, "anchor-blocks")

    spark = vectors.sparkSession
    folder, schema = run_folder(spark, "hard-negatives"), "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(f"{folder}/group=-1")
    for nth, group in enumerate(_groups(anchors, kind)):
        every = Windows(np.arange(len(group.ids)), np.full(len(group.ids), LOWEST), np.full(len(group.ids), HIGHEST))
        found = _best_of(blocks, kind, group, every, True, positives).toPandas()
        of, score, positive = (found[c].to_numpy(np.int64) for c in ("window", "score", "id"))
        whole = [int(s) for s in score]
        least = np.array([-(-s * least_percent // 100) for s in whole], np.int64)
        most = np.array([s * most_percent // 100 for s in whole], np.int64)
        some = least <= most
        windows = Windows(of[some], least[some], most[some])
        pairs = spark.createDataFrame(pa.table({"window": np.arange(some.sum()), "anchor_id": group.ids[of[some]], "positive_id": positive[some], "positive_score": score[some]}))
        negative = _best_of(blocks, kind, group, windows, False, negatives)
        named = negative.withColumnsRenamed({"id": "negative_id", "score": "negative_score"}).join(pairs, "window")
        named.select(*(f.split()[0] for f in schema.split(", "))).write.parquet(f"{folder}/group={nth}")
    return spark.read.schema(schema).parquet(folder).select(*(f.split()[0] for f in schema.split(", ")))
