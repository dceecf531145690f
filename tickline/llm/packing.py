"""Pack tokenized documents into as few fixed-length sequences as possible.

Only a document longer than a sequence is cut, into full pieces behind one
shorter first piece.  Pieces are packed by length alone, so the plan is made
from a count per length, whose size does not depend on the corpus:

1. *Linear grouping*: long pieces, in order of length, are dealt into groups of
   equal cardinality, and each is rounded up to the longest of its group.
2. *Configurations*: how often to use which combination of the few group sizes
   is a linear program, solved by generating combinations on demand.
3. *Substitution*: real lengths take the places of the rounded ones.
4. *Best fit*: all pieces left, longest first, go where the least room
   remains: short ones, those for the smallest place of each combination, and
   those lost when the program's solution was rounded down.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.llm.tokens import encode
from tickline.session import run_folder

#: Pieces of up to a quarter of a sequence are short: they only fill gaps.
SHORT_SHARE = 4
GROUPS = 128
_EPSILON = 1e-7


def _rounded_groups(counts: np.ndarray, shortest: int) -> tuple[list[int], list[list[list[int]]]]:
    """Group sizes, and the ``[length, count]`` runs of each group, longest first."""
    total = int(counts[shortest:].sum())
    sizes, members, room = [], [], 0
    for length in range(len(counts) - 1, shortest - 1, -1):
        left = int(counts[length])
        while left:
            if not room:
                room = math.ceil(total / GROUPS)
                if not sizes or sizes[-1] != length:  # groups of one size are the same to the program
                    sizes.append(length)
                    members.append([])
            taken = min(left, room)
            members[-1].append([length, taken])
            left, room = left - taken, room - taken
    return sizes, members


def _best_combination(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> np.ndarray:
    """The combination of sizes within the capacity that is worth most."""
    useful = np.flatnonzero(worth > _EPSILON)
    best, pick = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = useful[sizes[useful] <= room]
        best[room] = best[room - 1]
        if len(fits):
            values = best[room - sizes[fits]] + worth[fits]
            top = int(values.argmax())
            if values[top] > best[room] + _EPSILON:
                best[room], pick[room] = values[top], fits[top]
    uses, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if pick[room] < 0:
            room -= 1
        else:
            uses[pick[room]] += 1
            room -= sizes[pick[room]]
    return uses


def _configurations(sizes: list[int], demand: list[int], capacity: int, rounds: int = 2000) -> list[tuple[np.ndarray, int]]:
    """Combinations of sizes and how often to use each, rounded down from the linear program's optimum."""
    sizes = np.array(sizes)
    basis = np.diag(capacity // sizes).astype(float)
    for _ in range(rounds):
        uses = np.linalg.solve(basis, np.array(demand, dtype=float))
        worth = np.linalg.solve(basis.T, np.ones(len(sizes)))
        entering = _best_combination(sizes, worth, capacity)
        if entering @ worth <= 1 + 1e-6:
            break
        change = np.linalg.solve(basis, entering)
        ratio = np.where(change > _EPSILON, np.maximum(uses, 0) / np.where(change > _EPSILON, change, 1), np.inf)
        basis[:, int(ratio.argmin())] = entering
    uses = np.linalg.solve(basis, np.array(demand, dtype=float))
    return [(basis[:, k], int(uses[k] + _EPSILON)) for k in range(len(sizes)) if uses[k] + _EPSILON >= 1]


@dataclass
class PackingPlan:
    """Where the n-th piece of each length goes.

    Pieces ``first[r] .. first[r + 1] - 1`` of a length go, in order, to the
    sequences from ``sequence[r]`` on, all at ``offset[r]``.  ``runs`` gives
    the rows of each length.
    """

    capacity: int
    sequences: int = 0
    placed: defaultdict = field(default_factory=lambda: defaultdict(int))
    runs: defaultdict = field(default_factory=lambda: defaultdict(list))

    def put(self, length: int, count: int, sequence: int, offset: int) -> None:
        self.runs[length].append((self.placed[length], sequence, offset))
        self.placed[length] += count

    def open(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def locate(self, length: np.ndarray, nth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the ``nth`` piece of each ``length``."""
        sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
        for value in np.unique(length):
            rows = np.flatnonzero(length == value)
            first, start, at = np.array(self.runs[int(value)], dtype=np.int64).T
            run = np.searchsorted(first, nth[rows], side="right") - 1
            sequence[rows], offset[rows] = start[run] + nth[rows] - first[run], at[run]
        return sequence, offset


def plan_packing(counts: np.ndarray, capacity: int) -> PackingPlan:
    """Plan sequences of ``capacity`` tokens for ``counts[n]`` pieces of each length n."""
    plan, left = PackingPlan(capacity), counts.astype(np.int64).copy()
    rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by free tokens: first sequence, count
    if left[capacity]:
        plan.put(capacity, int(left[capacity]), plan.open(int(left[capacity])), 0)
        left[capacity] = 0
    sizes, members = _rounded_groups(left, capacity // SHORT_SHARE + 1)
    if sizes:
        for combination, times in _configurations(sizes, [sum(n for _, n in m) for m in members], capacity):
            places = np.repeat(np.arange(len(sizes)), combination.astype(int))
            if len(places) < 2:
                continue  # best fit may find these a partner that only rounding ruled out
            alike = [(plan.open(times), times, 0)]  # sequences filled in the same way: first, count, tokens used
            for group in places:
                filled, runs = [], members[group]
                for first, count, used in alike:
                    while count and runs:
                        length, n = runs[0][0], min(count, runs[0][1])
                        plan.put(length, n, first, used)
                        filled.append((first, n, used + length))
                        first, count, left[length] = first + n, count - n, left[length] - n
                        runs[0][1] -= n
                        if not runs[0][1]:
                            runs.pop(0)
                    if count:
                        filled.append((first, count, used))
                alike = filled
            for first, count, used in alike:
                rooms[capacity - used].append((first, count))
    for length in range(capacity, 0, -1):
        while left[length]:
            n = int(left[length])
            room = min((r for r, runs in rooms.items() if r >= length and runs), default=capacity)
            if not rooms[room]:
                opened = math.ceil(n / (capacity // length))
                rooms[capacity].append((plan.open(opened), opened))
            first, count = rooms[room].pop()
            each = min(room // length, n)
            filled = min(count, n // each)
            for k in range(each):
                plan.put(length, filled, first, capacity - room + k * length)
            rooms[room - each * length].append((first, filled))
            if count > filled:
                rooms[room].append((first + filled, count - filled))
            left[length] -= filled * each
    return plan


def tokenized_pieces(docs: DataFrame, tokenizer: str, text: str = "text", capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every document, stored in the session's shared folder.

    ``tokenizer`` is the text of a tokenizer file.  Every document ends with
    ``end_id``; a null text counts as empty, so it gives that one token.  The
    other columns of ``docs`` come along (those named like an added one are
    replaced).  Added: ``piece`` (from 0), ``start`` (tokens before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), and ``part`` and
    ``nth``, which number the pieces of each length.
    """
    spark = docs.sparkSession
    added = {"piece": "int", "start": "long", "length": "long", "ids": "binary", "part": "int", "nth": "long"}
    docs = docs.drop(*(added.keys() - {text}))
    kept = [f for f in docs.schema if f.name != text]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), *(f"{n} {t}" for n, t in added.items())])
    shared = spark.sparkContext.broadcast(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for begin in range(0, len(batch), 256):
                some = batch.slice(begin, 256)
                rows = []
                for row, content in enumerate(some.column(text).to_pylist()):
                    ids = np.append(encode(shared.value, content), end_id).astype("<u4")
                    first = (len(ids) - 1) % capacity + 1
                    for piece, start in enumerate([0, *range(first, len(ids), capacity)]):
                        length = capacity if piece else first
                        rows.append((row, piece, start, length, ids[start : start + length].tobytes(), part, seen[length]))
                        seen[length] += 1
                index, *columns = zip(*rows)
                carried = some.select([f.name for f in kept]).take(pa.array(index))
                types = [pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [*carried.columns, *(pa.array(c, t) for c, t in zip(columns, types))], names=[*carried.schema.names, *added]
                )

    folder = run_folder(spark, "pieces")
    docs.mapInArrow(cut, schema).write.option("compression", "zstd").parquet(folder)
    return spark.read.parquet(folder)


def place_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each; sequences have no gaps inside.

    Needs the columns ``length``, ``part`` and ``nth`` of :func:`tokenized_pieces`
    and drops the last two.  Columns that are not needed should be left out
    before, as large inputs are shuffled here.
    """
    counts = pieces.groupBy("part", "length").agg((F.max("nth") + 1).alias("n"))
    totals = np.zeros(capacity + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():
        totals[row.length] = row.n
    plan = pieces.sparkSession.sparkContext.broadcast(plan_packing(totals, capacity))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ahead = counts.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_ahead"))

    @F.pandas_udf("sequence_id long, offset long")
    def locate(length: pd.Series, nth: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.value.locate(length.to_numpy(), nth.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    pieces = pieces.drop("sequence_id", "offset").join(ahead, ["part", "length"])
    pieces = pieces.withColumn("_place", locate("length", F.col("nth") + F.col("_ahead")))
    return pieces.select("*", "_place.*").drop("part", "nth", "_ahead", "_place")
