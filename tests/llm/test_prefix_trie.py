"""The prefix trie against plain dictionaries of all beginnings."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from tickline.llm.prefix_trie import TernaryTrie, medians, prefix_trie

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth string"
NONE = hashlib.sha256(b"").hexdigest()


def by_brute_force(rows):
    turns = [(k, tuple((t[0] or "", t[1] or "") for t in v or [])) for k, v, _ in rows if k is not None]
    members, leaves, saved = defaultdict(list), Counter(), Counter()
    for k, v in turns:
        for d in range(len(v) + 1):
            members[v[:d]].append(k)
    children = Counter(p[:-1] for p in members if p)
    for p, m in members.items():
        words = len(re.findall(r"[^ \t-\r]+", p[-1][1])) if p else 0
        for d in range(len(p) + 1):
            leaves[p[:d]] += not children[p]
            saved[p[:d]] += (len(m) - 1) * words
    ends = lambda p: hashlib.sha256(",".join(map(str, sorted(k for k, v in turns if v == p))).encode()).hexdigest()
    above = lambda p: min(members[p[:-1]]) if p else None
    return sorted(map(str, ((min(m), len(p), above(p), len(m), children[p], leaves[p], saved[p], ends(p)) for p, m in members.items())))


@pytest.fixture(scope="module")
def conversations():
    # turns made up for the test; few different ones, so that many conversations begin alike or are copies
    rng = random.Random(9)
    turn = lambda: rng.choice([("user", "hi there"), ("user", "why  so\tlate?"), ("assistant", "hi there"), ("user", None), (None, ""), ("a", "b"), ("", "ab")])
    rows = [(k, [turn() for _ in range(rng.choice([0, 1, 2, 3, 3, 4, 9]))], "mine") for k in range(400)]
    copy = [("user", "hi there"), ("assistant", "hello")]
    rows += [(k, copy, None) for k in range(1000, 1300)] + [(-5, copy, None), (7, copy, None), (None, copy, None), (2000, None, None)]
    return rows


@pytest.mark.parametrize("shard_turns", [1, 30, 200_000])
def test_every_beginning_has_its_figures(spark, conversations, shard_turns):
    found = prefix_trie(spark.createDataFrame(conversations, SCHEMA).repartition(3), shard_turns=shard_turns)
    assert sorted(str(tuple(r)) for r in found.collect()) == by_brute_force(conversations)


def test_one_long_conversation_and_none(spark):
    turns = [("user", f"turn {k}") for k in range(3000)]
    found = prefix_trie(spark.createDataFrame([(1, turns, None)], SCHEMA), shard_turns=100)
    assert found.count() == 3001
    assert found.where("n_leaves = 1 and saved_tokens = 0 and n_convs = 1").count() == 3001
    assert found.where(f"ends_sha256 <> '{NONE}'").count() == 1
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_median_insertion_keeps_searches_short():
    trie = TernaryTrie()
    assert sorted(medians(1023)) == list(range(1023))
    ends = [trie.insert([k]) for k in medians(1023)]
    assert len(set(ends)) == 1023

    def height(at):
        return 1 + max(height(trie.lower[at]), height(trie.higher[at])) if at else 0

    assert height(trie.first[0]) == 10
