"""What conversations share: the trie of their first turns.

Conversations are sorted by their turns and cut into shards of consecutive ones.
Within a shard every distinct turn gets a number, and the conversations go into
a ternary search tree: each node has a binary search tree of the turns that
follow it.  The middle conversation is inserted first, then the middle of each
half, and so on, which keeps those search trees balanced.  One pass from the
newest node back to the root then adds up members, leaves and savings.

Only nodes on the way to a shard's first or last conversation can also lie in
other shards.  Their figures are merged afterwards; all other nodes are final.
However many conversations begin alike, or are copies, they spread over shards.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickline.llm.tables import stored

#: Bytes that stand for a turn.
KEY = 16
#: Turns, and conversations, that one shard holds; a single longer conversation makes a larger one.
SHARD_TURNS = 200_000
#: Nodes below one parent look up its name in so many places.
SALTS = 16

COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE_SCHEMA = (
    "shard long, node binary, parent binary, words long, ends string, conv_id long, depth long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


class TernaryTrie:
    """A trie of number sequences; node 0 is the root, and every node comes after its parent."""

    def __init__(self):
        self.turn, self.parent, self.depth = [-1], [0], [0]
        self.first, self.lower, self.higher = [0], [0], [0]

    def _add(self, turn: int, parent: int) -> int:
        self.turn.append(turn)
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1)
        for links in (self.first, self.lower, self.higher):
            links.append(0)
        return len(self.turn) - 1

    def insert(self, turns: list[int]) -> int:
        """The node at the end of a sequence, made if absent."""
        node = 0
        for turn in turns:
            at = self.first[node]
            if not at:
                at = self.first[node] = self._add(turn, node)
            while (here := self.turn[at]) != turn:
                side = self.lower if turn < here else self.higher
                if not side[at]:
                    side[at] = self._add(turn, node)
                at = side[at]
            node = at
        return node


def medians(n: int) -> Iterator[int]:
    """0 to n - 1: the middle one, then the middle of each half, and so on."""
    parts = deque([(0, n)])
    while parts:
        a, b = parts.popleft()
        if a < b:
            yield (a + b) // 2
            parts += [(a, (a + b) // 2), ((a + b) // 2 + 1, b)]


def _shard_nodes(shard: int, convs: list[int], paths: list[bytes], words: list[list[int]]) -> pa.RecordBatch:
    """The trie of sorted conversations as ``NODE_SCHEMA``; only nodes that may lie in other shards have a name."""
    starts = [k for k in range(len(paths)) if not k or paths[k] != paths[k - 1]]
    turns = [[paths[k][i : i + KEY] for i in range(0, len(paths[k]), KEY)] for k in starts]
    words_of = {key: n for k, keys in zip(starts, turns) for key, n in zip(keys, words[k])}
    keys = sorted(words_of)
    number = {key: i for i, key in enumerate(keys)}
    trie, end = TernaryTrie(), [0] * len(starts)
    for k in medians(len(starts)):
        end[k] = trie.insert([number[key] for key in turns[k]])

    size = len(trie.turn)
    members, least, ends = [0] * size, [None] * size, [None] * size
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for node, a, b in zip(end, starts, [*starts[1:], len(paths)]):
        members[node], least[node], ends[node] = b - a, convs[a], ",".join(map(str, convs[a:b]))
    length = [words_of[keys[turn]] for turn in trie.turn[1:]]
    length.insert(0, 0)
    for node in range(size - 1, -1, -1):
        saved[node] += (members[node] - 1) * length[node]
        leaves[node] = leaves[node] or 1
        if node:
            up = trie.parent[node]
            members[up] += members[node]
            least[up] = least[node] if least[up] is None else min(least[up], least[node])
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]

    name = {0: bytes(KEY)}
    for node in (end[0], end[-1]):
        way = []
        while node not in name:
            way.append(node)
            node = trie.parent[node]
        for node in reversed(way):
            name[node] = hashlib.blake2b(name[trie.parent[node]] + keys[trie.turn[node]], digest_size=KEY).digest()
    above = [None, *trie.parent[1:]]
    digest = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    columns = {
        "shard": [shard] * size,
        "node": [name.get(k) for k in range(size)],
        "parent": [name.get(up) for up in above],
        "words": length,
        "ends": [ends[k] if k in name else None for k in range(size)],
        "conv_id": least,
        "depth": trie.depth,
        "parent_conv_id": [None if up is None or up in name else least[up] for up in above],
        "n_convs": members,
        "n_children": children,
        "n_leaves": leaves,
        "saved_tokens": saved,
        "ends_sha256": [None if k in name else digest(ends[k]) for k in range(size)],
    }
    kinds = {"node": pa.binary(), "parent": pa.binary(), "ends": pa.string(), "ends_sha256": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array(v, kinds.get(c, pa.int64())) for c, v in columns.items()], list(columns))


def _merged(shared: DataFrame) -> DataFrame:
    """One row for each named node, from its rows in one or several consecutive shards.

    Every shard counts its nodes as if no other had them.  The nodes that a shard
    has in common with earlier ones lie on one way down from the root.  What was
    counted again is summed up from the end of that way, and taken off.
    """
    of_node = Window.partitionBy("node").orderBy("shard")
    shared = shared.withColumns({"again": F.row_number().over(of_node) > 1, "was_leaf": F.lag("n_children").over(of_node) == 0})
    below = Window.partitionBy("shard", "again").orderBy(F.desc("depth"))
    again = lambda value: F.when(F.col("again"), value).otherwise(0)
    shared = shared.withColumns(
        {
            "n_children": F.col("n_children") - again((F.row_number().over(below) > 1).cast("long")),
            "n_leaves": F.col("n_leaves") - again(F.sum(F.col("was_leaf").cast("long")).over(below)),
            "saved_tokens": F.col("saved_tokens") + again(F.sum("words").over(below)),
        }
    )
    least = [F.min(c).alias(c) for c in ("parent", "depth", "conv_id")]
    return shared.groupBy("node").agg(*least, *(F.sum(c).alias(c) for c in COUNTS))


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's ids, which arrive in order and are never held together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        found = lambda: pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])
        for batch in batches:
            for at, text in zip(batch.column("node"), batch.column("ends")):
                if at.as_py() == node:
                    digest.update(b",")
                else:
                    if node is not None:
                        yield found()
                    node, digest = at.as_py(), hashlib.sha256()
                digest.update(text.as_py().encode())
        if node is not None:
            yield found()

    ordered = ends.select("node", "shard", "ends").repartition("node").sortWithinPartitions("node", "shard")
    return ordered.mapInArrow(run, "node binary, ends_sha256 string")


def _text(turn: Column, field: str) -> Column:
    return F.coalesce(turn[field], F.lit(""))


def prefix_trie(conversations: DataFrame, key: str = "conv_id", turns: str = "turns", shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each distinct beginning of ``conversations``, from the empty one to whole conversations.

    ``key`` is an integer column, ``turns`` an array of structs with ``role`` and
    ``text``; a null role or text is empty, null turns are none, and
    conversations without a key are left out.  Other columns play no part.
    No conversations give no rows.  Columns:

    * ``conv_id``: the smallest key among the members, the conversations that begin so;
    * ``depth``: the number of turns; ``parent_conv_id``: ``conv_id`` of the beginning without the last one;
    * ``n_convs``: members; ``n_children``: beginnings one turn longer; ``n_leaves``: those from here on that have none;
    * ``saved_tokens``: words that need not be stored or computed again when members share the turns from here on,
      this last one included;
    * ``ends_sha256``: SHA-256 of the keys of members without further turns, ascending and joined by commas.
    """
    listed = F.coalesce(turns, F.array().cast(conversations.schema[turns].dataType))
    whole = lambda t: F.md5(F.concat(F.length(_text(t, "role")).cast("string"), F.lit(":"), _text(t, "role"), _text(t, "text")))
    n_words = lambda t: F.regexp_count(_text(t, "text"), F.lit(r"[^ \t-\r]+")).cast("long")
    hashed = conversations.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("conv"),
        F.unhex(F.array_join(F.transform(listed, whole), "")).alias("path"),
        F.transform(listed, n_words).alias("words"),
    )

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, size, held = TaskContext.get().partitionId() << 32, 0, ([], [], [])
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("conv", "path", "words"))):
                if size and size + len(row[2]) + 1 > shard_turns:
                    yield _shard_nodes(shard, *held)
                    shard, size, held = shard + 1, 0, ([], [], [])
                for values, value in zip(held, row):
                    values.append(value)
                size += len(row[2]) + 1
        if size:
            yield _shard_nodes(shard, *held)

    # stored first, since range partitioning reads its input twice
    ordered = stored(hashed, "conversation-paths").repartitionByRange("path", "conv").sortWithinPartitions("path", "conv")
    found = stored(ordered.mapInArrow(nodes, NODE_SCHEMA), "trie-nodes")
    shared, final = found.where("node is not null"), found.where("node is null")
    merged = _merged(shared).join(_digests(shared.where("ends is not null")), "node", "left")
    merged = stored(merged.fillna({"ends_sha256": hashlib.sha256(b"").hexdigest()}), "trie-merged")

    columns = ["conv_id", "depth", "parent_conv_id", *COUNTS, "ends_sha256"]
    below = final.where("parent is not null").drop("parent_conv_id").select("parent", *(c for c in columns if c != "parent_conv_id"))
    below = below.unionByName(merged.drop("node")).withColumn("salt", F.pmod(F.hash("conv_id", "depth"), F.lit(SALTS)))
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    names = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), salts)
    return final.where("parent is null").select(columns).unionByName(below.join(names, ["parent", "salt"], "left").select(columns))
