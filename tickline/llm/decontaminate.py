"""Find benchmark passages in a corpus through a positional inverted index.

The corpus is indexed in segments, each a bounded amount of text.  A segment
stores, for every word in it, the ascending positions it occurs at (its
postings).  A phrase is found by intersecting the postings of its words, each
shifted by the word's place in the phrase, from the word with the fewest
postings to the most frequent one, so few candidates remain after the first
steps.  With ``slop``, words may also lie that many positions off their place,
which finds passages with words inserted, dropped or swapped.

Segments are independent, so no list of a frequent word is ever gathered in one
task.  The benchmark is broadcast in blocks of bounded size, and one pass over the
segments searches for many blocks; only a very large benchmark takes more passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.llm.tables import stored as written
from tickline.llm.words import ALPHANUMERIC, find_words, slices
from tickline.session import run_folder

#: Text of one segment, words of one block of phrases, and blocks searched for in one pass over the index.
SEGMENT_BYTES = 4 << 20
BLOCK_WORDS = 200_000
PASS_BLOCKS = 16
#: Positions left free between two texts, so that no phrase reaches into the next.
GAP = 1 << 10


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The positional index of ``docs``, one row per segment, stored in the session's shared folder.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z in
    lower case.  A null text has no words but keeps its place in the index.
    """
    spark = docs.sparkSession
    kind = docs.schema[key].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, text, SEGMENT_BYTES):
                segment += 1
                words = find_words(part.column(text), ALPHANUMERIC)
                hashes = words.hashes(fold_case=True)
                begin = words.first[:-1] + GAP * np.arange(len(part))
                position = np.arange(len(hashes)) + GAP * np.repeat(np.arange(len(part)), words.counts)
                order = np.argsort(hashes, kind="stable")
                terms, first = np.unique(hashes[order], return_index=True)
                stored = [begin, words.counts, terms, np.append(first, len(order)), position[order].astype(np.int32 if len(part) * GAP + len(order) < 2**31 else np.int64)]
                keys = pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part.column(key))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([segment], pa.int64()), keys, *(pa.array([x.tobytes()]) for x in stored), pa.array([stored[-1].itemsize], pa.int32())],
                    ["segment", "keys", "begin", "n_words", "terms", "first", "postings", "width"],
                )

    schema = f"segment long, keys array<{kind}>, begin binary, n_words binary, terms binary, first binary, postings binary, width int"
    folder = run_folder(spark, "word-index")
    docs.select(key, text).mapInArrow(index, schema).write.option("compression", "zstd").parquet(folder)
    return spark.read.parquet(folder)


@dataclass
class Phrases:
    """Phrases of at most ``window`` words: their items, word hashes (a row each) and lengths."""

    item: np.ndarray
    words: np.ndarray
    length: np.ndarray


def phrase_blocks(items: DataFrame, item: str, text: str, window: int) -> Iterator[Phrases]:
    """The windows of all item texts in blocks; an item shorter than a window is one phrase."""
    names, texts, size = [], [], 0

    def block() -> Phrases:
        words = find_words(pa.array(texts, pa.string()), ALPHANUMERIC)
        start = np.flatnonzero((words.left() >= window) | (np.arange(len(words.start)) == np.repeat(words.first[:-1], words.counts)))
        length = np.minimum(words.left()[start], window)
        hashes = np.append(words.hashes(fold_case=True), np.zeros(window, np.uint64))
        owner = np.searchsorted(words.first, start, side="right") - 1
        return Phrases(np.array(names)[owner], hashes[start[:, None] + np.arange(window)], length)

    for row in items.where(F.col(text).isNotNull() & F.col(item).isNotNull()).select(F.col(item).cast("string"), text).toLocalIterator():
        names.append(row[0])
        texts.append(row[1])
        size += len(row[1]) // 4 + 1
        if size > BLOCK_WORDS:
            yield block()
            names, texts, size = [], [], 0
    if names:
        yield block()


def _matches(terms: np.ndarray, first: np.ndarray, postings: np.ndarray, phrases: Phrases, slop: int) -> tuple[np.ndarray, ...]:
    """Phrases found in a segment, the position each begins at, and that of its rarest word."""
    term = np.minimum(np.searchsorted(terms, phrases.words), len(terms) - 1)
    place = np.arange(phrases.words.shape[1])
    used = place < phrases.length[:, None]
    count = np.where(terms[term] == phrases.words, first[term + 1] - first[term], 0)
    possible = np.flatnonzero((count > 0).all(axis=1, where=used))
    order = np.argsort(np.where(used, count, np.iinfo(np.int64).max)[possible], axis=1, kind="stable")
    # the postings of each phrase's rarest word, moved to where the phrase would begin
    rarest = term[possible, order[:, 0]]
    n = first[rarest + 1] - first[rarest]
    phrase = np.repeat(np.arange(len(possible)), n)
    begin = postings[np.arange(n.sum()) + np.repeat(first[rarest] - (np.cumsum(n) - n), n)].astype(np.int64) - np.repeat(order[:, 0], n)
    # all postings as one ascending list, so that one search serves many words
    span = np.int64(postings.max() + 2 * GAP)
    ascending = np.repeat(np.arange(len(terms)), np.diff(first)) * span + postings
    for step in range(1, len(place)):
        word = order[phrase, step]
        wanted = term[possible[phrase], word] * span + begin + word
        near = ascending[np.minimum(np.searchsorted(ascending, wanted - slop), len(ascending) - 1)]
        found = (step >= phrases.length[possible[phrase]]) | (np.abs(near - wanted) <= slop)
        phrase, begin = phrase[found], begin[found]
    return possible[phrase], begin, begin + order[phrase, 0]


def find_passages(index: DataFrame, items: DataFrame, item: str = "item_id", text: str = "text", window: int = 10, slop: int = 0) -> DataFrame:
    """Which words of each indexed text lie in a passage of ``items``.

    A passage is any run of ``window`` words of an item, or a whole shorter
    item.  Returns one row per indexed text: its ``key``, ``n_words``, ``n_hit``
    (words inside passages), ``items`` (sorted ids, as text, of the items found)
    and ``hits``, the passages as structs of item, first word and length.
    Items without id, text or words are ignored.
    """
    spark = index.sparkSession
    kind = index.schema["keys"].dataType.elementType.simpleString()
    if slop >= GAP // 4 or window >= GAP // 4:
        raise ValueError(f"window and slop must be below {GAP // 4}")
    schema = f"key {kind}, segment long, nth int, n_words long, hits array<struct<item: string, start: long, length: int>>"

    def search(blocks):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    read = lambda name, kind: np.frombuffer(batch.column(name)[row].as_buffer(), kind)
                    begin, words, first = read("begin", np.int64), read("n_words", np.int64), read("first", np.int64)
                    postings = read("postings", np.int32 if batch.column("width")[row].as_py() == 4 else np.int64)
                    hits = [[] for _ in begin]
                    for phrases in blocks.value if len(postings) else []:
                        phrase, start, rarest = _matches(read("terms", np.uint64), first, postings, phrases, slop)
                        owner = np.searchsorted(begin, rarest, side="right") - 1
                        for item, at, length, text in zip(phrases.item[phrase], start, phrases.length[phrase], owner):
                            hits[text].append({"item": str(item), "start": int(at - begin[text]), "length": int(length)})
                    for found in hits:
                        found.sort(key=lambda hit: (hit["start"], hit["item"]))
                    segment = np.full(len(begin), batch.column("segment")[row].as_py())
                    columns = [pa.array(segment), pa.array(np.arange(len(begin), dtype=np.int32)), pa.array(words)]
                    kinds = pa.list_(pa.struct([("item", pa.string()), ("start", pa.int64()), ("length", pa.int32())]))
                    yield pa.RecordBatch.from_arrays([batch.column("keys")[row].values, *columns, pa.array(hits, kinds)], ["key", "segment", "nth", "n_words", "hits"])

        return run

    blocks, passes = phrase_blocks(items, item, text, window), []
    while (some := list(islice(blocks, PASS_BLOCKS))) or not passes:
        sent = spark.sparkContext.broadcast(some)
        passes.append(index.mapInArrow(search(sent), schema))
        if len(some) == PASS_BLOCKS:
            # more may follow, so these are searched for now and then forgotten
            passes[-1] = written(passes[-1], "passages")
            sent.destroy()
    result = reduce(DataFrame.unionByName, passes)
    if len(passes) > 1:
        hits = F.array_sort(F.flatten(F.collect_list("hits")), lambda a, b: F.when(a["start"] < b["start"], -1).when(a["start"] > b["start"], 1).otherwise(0))
        result = result.groupBy("segment", "nth").agg(F.first("key").alias("key"), F.first("n_words").alias("n_words"), hits.alias("hits"))
    # passages in order of their start each add the words that lie beyond the ones before
    ends = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    end = lambda hit: F.least(hit["start"] + hit["length"], F.col("n_words"))
    covered = F.aggregate(
        F.array_sort(F.transform("hits", lambda h: F.struct(F.greatest(h["start"], F.lit(0)).alias("start"), h["length"].alias("length")))),
        ends,
        lambda a, h: F.struct((a["n"] + F.greatest(end(h) - F.greatest(h["start"], a["end"]), F.lit(0))).alias("n"), F.greatest(a["end"], end(h)).alias("end")),
    )["n"]
    return result.select("key", "n_words", covered.alias("n_hit"), F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["item"]))).alias("items"), "hits")
