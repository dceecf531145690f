"""Groups of near-duplicate texts, by HyperMinHash signatures and exact confirmation.

A text is the set of its word shingles.  Two texts are linked if their sets have
at least a given Jaccard similarity; a group is all that links connect.

1. *Signature*: the first bits of a shingle's hash pick one of 256 buckets.  Of
   the smallest remainder in each bucket, the number of leading zeros and the
   ten bits after them are kept: 16 bits a bucket.  An empty bucket copies
   another one, in an order that is the same for all texts.
2. *Bands*: texts that agree in all seven registers of a band fall into one
   cluster, directly or through others.  At a similarity of 0.85 two texts share
   no band once in a million times.
3. *Links*: within a cluster, the share of equal registers, corrected for chance
   agreement, estimates the similarity; pairs that may reach the threshold are
   confirmed on their full sets.  A text already in the group is not compared
   with the others of that group again, so copies of one text cost little more
   than one comparison each.  Clusters of more than ``BLOCK`` texts are split
   into blocks, and each pair of blocks is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.llm.components import connected_components
from tickline.llm.tables import stored
from tickline.llm.words import SPACED, find_words, mix, run_hashes, slices

BUCKETS, MANTISSA_BITS = 256, 10
BANDS, ROWS = 36, 7
#: How often registers of unrelated texts agree: equal mantissas and, one time in three, equal zeros.
CHANCE = 2.0**-MANTISSA_BITS / 3
BLOCK = 4000

#: For each bucket, the order in which it looks at others while it is empty.
_FALLBACK = np.random.default_rng(7).permuted(np.tile(np.arange(BUCKETS), (BUCKETS, 1)), axis=1)
_MIXERS = mix(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the word shingles of each text; fewer words than a shingle count as one."""
    words = find_words(texts, SPACED)
    hashes = words.hashes(fold_case=True)
    shingles = run_hashes(hashes, size)
    sets = []
    for begin, end in zip(words.first[:-1], words.first[1:]):
        if 0 < end - begin < size:
            sets.append(run_hashes(hashes[begin:end], int(end - begin), lane=int(end - begin)))
        else:
            sets.append(np.unique(shingles[begin : max(begin, end - size + 1)]))
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The 16-bit registers of each set, a row each; an empty set has zeros only."""
    least = np.zeros((len(sets), BUCKETS), np.uint64)
    for row, hashes in enumerate(sets):
        bucket = (hashes >> np.uint64(56)).astype(np.int64)
        first = np.flatnonzero(np.diff(bucket, prepend=-1))
        least[row, bucket[first]] = (hashes[first] << np.uint64(8)) | np.uint64(1)
    zeros = 64 - np.frexp(least.astype(np.float64))[1].astype(np.uint64)
    mantissa = (least << np.minimum(zeros + np.uint64(1), np.uint64(63))) >> np.uint64(64 - MANTISSA_BITS)
    registers = np.where(least > 0, (zeros + np.uint64(1)) << np.uint64(MANTISSA_BITS) | mantissa, 0).astype(np.uint16)
    original = registers.copy()
    open_rows = np.flatnonzero((original == 0).any(axis=1) & (original > 0).any(axis=1))
    for attempt in range(BUCKETS):
        if not len(open_rows):
            break
        some = registers[open_rows]
        registers[open_rows] = np.where(some == 0, original[open_rows][:, _FALLBACK[:, attempt]], some)
        open_rows = open_rows[(registers[open_rows] == 0).any(axis=1)]
    return registers


def band_keys(registers: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of each signature."""
    bands = registers[:, : BANDS * ROWS].reshape(-1, BANDS, ROWS).astype(np.uint64)
    return mix((mix(bands + np.uint64(1)) * _MIXERS).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def similar_links(ids: np.ndarray, sets: list[np.ndarray], registers: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all groups among the given sets; each is confirmed on the full sets."""
    size = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    codes = np.split(codes, np.cumsum(size)[:-1])
    marked = np.zeros(max(int(c.max()) for c in codes) + 1, bool)
    # estimates vary with the number of different values behind the registers; six standard deviations are allowed
    least = percent / 100 - 6 * np.sqrt(0.25 / np.minimum(size, BUCKETS))
    links, waiting = [], np.arange(len(ids))
    while len(waiting):
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            one = reached.pop()
            estimate = ((registers[waiting] == registers[one]).mean(axis=1) - CHANCE) / (1 - CHANCE)
            maybe = waiting[estimate >= np.minimum(least[waiting], least[one])]
            if not len(maybe):
                continue
            marked[codes[one]] = True
            common = np.add.reduceat(marked[np.concatenate([codes[k] for k in maybe])], np.cumsum(size[maybe]) - size[maybe], dtype=np.int64)
            marked[codes[one]] = False
            found = maybe[100 * common >= percent * (size[one] + size[maybe] - common)]
            links += [(int(ids[one]), int(ids[k])) for k in found]
            reached += list(found)
            waiting = waiting[~np.isin(waiting, found)]
    return links


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: its ``key``, ``n_shingles``, ``component`` and ``kept``.

    Texts are compared as sets of ``shingle`` consecutive words, A-Z in lower
    case; a text of fewer words is one shingle.  Texts with at least ``percent``
    per cent of all their shingles in common are linked.  ``component`` is the
    smallest key that links lead to, and ``kept`` marks the row that has it.  A
    null or empty text is linked with nothing.  Keys should be unique; rows that
    repeat a kept key are all kept.  A null key never names a group.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    # tells rows apart between two reads of the input
    docs = docs.withColumn("row", F.xxhash64("key", "text"))
    kind = docs.schema["key"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column("text"), shingle)
                bands = pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * BANDS, pa.array(band_keys(signatures(sets)).view(np.int64).ravel()))
                digests = mix(np.array([s.sum(dtype=np.uint64) ^ mix(mix(s)).sum(dtype=np.uint64) for s in sets], np.uint64)).view(np.int64)
                ids = pa.array(digests, mask=np.array([not len(s) for s in sets]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), part.column("row"), pa.array([len(s) for s in sets], pa.int64()), ids, bands],
                    ["key", "row", "n_shingles", "set", "bands"],
                )

    texts = stored(docs.mapInArrow(describe, f"key {kind}, row long, n_shingles long, set long, bands array<long>"), "signatures")
    bands = texts.where("set is not null").select("set", F.explode("bands").alias("band"))
    hubs = bands.groupBy("band").agg(F.min("set").alias("hub"), F.max("set").alias("last")).where("hub < last").drop("last")
    clusters = connected_components(bands.join(hubs, "band").where("set <> hub").select("hub", "set").distinct())

    # one row stands for all that have the same set
    chosen = texts.groupBy("set").agg(F.min("row").alias("row")).join(clusters, F.col("set") == F.col("node")).drop("node")
    blocks = chosen.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    chosen = chosen.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("set"), "blocks").cast("int"))

    def sets_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column("text"), shingle)
                columns = [pa.array([s.tobytes() for s in sets]), pa.array([r.tobytes() for r in signatures(sets)])]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("component", "set", "blocks", "block")), *columns], [*("component", "set", "blocks", "block"), "shingles", "registers"])

    members = docs.join(chosen, "row").select("text", "component", "set", "blocks", "block")
    members = members.mapInArrow(sets_again, "component long, set long, blocks int, block int, shingles binary, registers binary")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tasks = members.withColumn("other", other).withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})

    def link(table: pa.Table) -> pa.Table:
        ids, first = np.unique(table.column("set").to_numpy(), return_index=True)
        sets = [np.frombuffer(table.column("shingles")[int(k)].as_buffer(), np.uint64) for k in first]
        registers = np.stack([np.frombuffer(table.column("registers")[int(k)].as_buffer(), np.uint16) for k in first])
        links = similar_links(ids, sets, registers, percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    links = tasks.select("component", "low", "high", "set", "shingles", "registers").groupBy("component", "low", "high").applyInArrow(link, "a long, b long")
    groups = connected_components(stored(links, "links"))
    texts = texts.drop("bands", "row").join(groups, F.col("set") == F.col("node"), "left").withColumn("group", F.coalesce("component", "set")).drop("component", "node")
    names = texts.where("group is not null").groupBy("group").agg(F.min("key").alias("name"))
    named = texts.join(names, "group", "left").withColumn("component", F.when(F.col("group").isNull(), F.col("key")).otherwise(F.col("name")))
    return named.select("key", "n_shingles", "component", F.col("key").eqNullSafe(F.col("component")).alias("kept"))
