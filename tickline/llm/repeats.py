"""Remove passages that occur more than once in a corpus.

A window is a run of consecutive words of one text.  Every word covered by a
window whose word sequence also starts elsewhere is removed.

1. *Sketch*: each partition counts its windows in a count-min sketch; the merged
   sketch never counts too few.  To keep it small, a window is counted through
   its anchor, the run of half its length with the smallest hash: equal windows
   have equal anchors, so an anchor occurs at least as often as its windows.
2. *Exact pass*: only windows whose estimate is two or more are grouped by their
   full hash.  Those that turn out to be unique are spared.
3. *Removal*: each text finds its suspected windows again, leaves out the spared
   ones and drops the words under the others.

The sketch holds only whether a count reached two, one bit a cell, and its size
is bounded.  Once a corpus outgrows that bound, more windows go to the exact
pass; the result is the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.llm.words import SPACED, Words, find_words, mix, run_hashes, slices

#: Cells of one piece of the sketch, which one task merges at a time.
PIECE_BITS = 22
#: Rows of the sketch, and the largest number of bits of a cell number: two rows of 2**30 cells take 256 MB.
ROWS = 2
MAX_BITS = 30


class _Windows:
    """The windows of a slice of texts: where each starts, and the hash of its anchor."""

    def __init__(self, texts: pa.Array, length: int):
        self.length = length
        self.words: Words = find_words(texts, SPACED)
        self.hashes = self.words.hashes()
        self.start = np.flatnonzero(self.words.left() >= length)
        anchors = run_hashes(self.hashes, length // 2)
        least, place = anchors, np.arange(len(anchors))
        span, wanted = 1, length - length // 2 + 1
        while span < wanted and len(least):  # the leftmost smallest of ever more neighbours
            step = min(span, wanted - span)
            right = least[step:] < least[:-step]
            place = np.where(right, place[step:], place[:-step])
            least = np.where(right, least[step:], least[:-step])
            span += step
        self.place, self.anchor = (place[self.start], least[self.start]) if len(self.start) else (self.start, self.start.astype(np.uint64))

    def anchors(self) -> np.ndarray:
        """The hash of every anchor, once for each place it occurs at."""
        return self.anchor[np.flatnonzero(np.diff(self.place, prepend=-1))]


def _cells(anchors: np.ndarray, bits: int) -> np.ndarray:
    """The cell of each anchor in every row of the sketch; rows follow one another."""
    return np.stack([(mix(anchors + np.uint64(row)) >> np.uint64(64 - bits)) + np.uint64(row << bits) for row in range(ROWS)])


def repeated_cells(docs: DataFrame, text: str, length: int, bits: int) -> np.ndarray:
    """A bit for each cell of the merged sketch: whether its count is two or more."""
    inside = (1 << PIECE_BITS) - 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [_Windows(part.column(text), length).anchors() for batch in batches for part in slices(batch, text)]
        cells, counts = np.unique(_cells(np.concatenate([np.zeros(0, np.uint64), *found]), bits), return_counts=True)
        borders = np.flatnonzero(np.diff(cells >> np.uint64(PIECE_BITS))) + 1
        for some, times in zip(np.split(cells, borders), np.split(counts, borders)):
            if len(some):
                own = (some & np.uint64(inside)).astype(np.uint32)
                row = [int(some[0]) >> PIECE_BITS], [own.tobytes()], [own[times > 1].tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array(row[0], pa.int32()), pa.array(row[1]), pa.array(row[2])], ["piece", "seen", "again"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def bits_of(piece: int, again: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([piece], pa.int32()), pa.array([np.packbits(again).tobytes()])], ["piece", "again"])

        piece = None
        for batch in batches:
            for row in batch.to_pylist():
                if row["piece"] != piece:
                    if piece is not None:
                        yield bits_of(piece, again)
                    piece, seen, again = row["piece"], np.zeros(inside + 1, bool), np.zeros(inside + 1, bool)
                cells = np.frombuffer(row["seen"], np.uint32)
                again[cells[seen[cells]]] = True
                again[np.frombuffer(row["again"], np.uint32)] = True
                seen[cells] = True
        if piece is not None:
            yield bits_of(piece, again)

    pieces = ROWS << (bits - PIECE_BITS)
    sketches = docs.select(text).mapInArrow(count, "piece int, seen binary, again binary")
    merged = sketches.repartition(min(pieces, 1024), "piece").sortWithinPartitions("piece").mapInArrow(merge, "piece int, again binary")
    cells = np.zeros((pieces, (inside + 1) // 8), np.uint8)
    for row in merged.toLocalIterator():
        cells[row.piece] = np.frombuffer(row.again, np.uint8)
    return cells.reshape(-1)


def _suspected(windows: _Windows, cells: np.ndarray, bits: int) -> np.ndarray:
    """Which windows the sketch counts twice or more."""
    new = np.diff(windows.place, prepend=-1) != 0
    spots = _cells(windows.anchor[new], bits)
    again = ((cells[spots >> np.uint64(3)] >> (7 - (spots & np.uint64(7)).astype(np.uint8))) & 1).all(axis=0)
    return again[np.cumsum(new) - 1] if len(again) else np.zeros(0, bool)


def _joined(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    start, size = words.start[kept], (words.end - words.start)[kept] + 1
    stops = np.cumsum(size)
    source = np.repeat(start - (stops - size), size) + np.arange(stops[-1] if len(stops) else 0)
    data = np.append(words.data, np.uint8(0x20))[np.minimum(source, len(words.data))]
    data[stops - 1] = 0x20
    number = np.concatenate([[0], np.cumsum(kept)])[words.first]
    ends = np.concatenate([[0], stops])[number]
    # every text but an empty one ends in a space too many
    last = ends[1:][np.diff(ends) > 0] - 1
    data = np.delete(data, last)
    ends = ends - np.concatenate([[0], np.cumsum(np.diff(ends) > 0)])
    return pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 35) -> DataFrame:
    """``docs`` without passages of ``length`` or more words that occur more than once.

    Words are separated by ASCII white space and compared as they are.  In the
    result they are joined by one space.  All copies of a passage go, also those
    within one text, and repeated rows are copies of each other.  Texts shorter
    than a window stay; a null text becomes an empty one.  Added columns, which
    replace columns of the same names: ``n_words`` (before) and ``n_removed``.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_words", "n_removed", "_spared").withColumn("_row", F.xxhash64(key, text))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    # eight cells for each anchor; texts have one about every 50 bytes
    bits = min(MAX_BITS, max(PIECE_BITS, (size // 6).bit_length()))
    sketch: Broadcast = spark.sparkContext.broadcast(repeated_cells(docs, text, length, bits))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                windows = _Windows(part.column(text), length)
                start = windows.start[_suspected(windows, sketch.value, bits)]
                owner = np.searchsorted(windows.words.first, start, side="right") - 1
                lanes = [run_hashes(windows.hashes, length, lane)[start].view(np.int64) if len(start) else start for lane in (1, 2)]
                rows = part.column("_row").to_numpy()[owner]
                nth = (start - windows.words.first[owner]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*map(pa.array, (*lanes, rows, nth))], ["a", "b", "_row", "start"])

    suspected = docs.select("_row", text).mapInArrow(suspects, "a long, b long, _row long, start int")
    unique = suspected.groupBy("a", "b").agg(F.count("*").alias("n"), F.min("_row").alias("_row"), F.min("start").alias("start")).where("n = 1")
    spared = unique.groupBy("_row").agg(F.collect_list("start").alias("_spared"))
    names = [c for c in docs.columns if c != "_row"]

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                windows = _Windows(part.column(text), length)
                words = windows.words
                repeated = np.zeros(len(words.start) + 1, bool)
                repeated[windows.start[_suspected(windows, sketch.value, bits)]] = True
                unique = part.column("_spared")
                repeated[unique.flatten().to_numpy() + np.repeat(words.first[:-1], unique.value_lengths().fill_null(0).to_numpy())] = False
                # a word goes if a repeated window starts at it or at one of the words before
                upto = np.cumsum(repeated[:-1])
                kept = upto == np.concatenate([np.zeros(min(length, len(upto)), upto.dtype), upto[:-length]])
                gone = words.counts - np.diff(np.concatenate([[0], np.cumsum(kept)])[words.first])
                columns = [_joined(words, kept) if n == text else part.column(n) for n in names]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(words.counts), pa.array(gone)], [*names, "n_words", "n_removed"])

    schema = ", ".join([*(f"`{n}` {docs.schema[n].dataType.simpleString()}" for n in names), "n_words long", "n_removed long"])
    return docs.join(spared, "_row", "left").select(*names, "_spared").mapInArrow(remove, schema)
