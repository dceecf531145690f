"""Hard negatives against a search through all pairs, and the parts it is made of."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickline.llm import hard_negatives
from tickline.llm.hard_negatives import LOWEST, Best, Block, exact_products, hilbert_places, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def by_brute_force(rows, is_anchor):
    known = [(k, [int(np.floor(256 * np.float64(np.float32(x)))) for x in v], label) for k, v, label, _ in rows
             if k is not None and v is not None and label is not None and all(x is not None and np.isfinite(x) for x in v)]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    found = set()
    for key, vector, label in known:
        if not is_anchor(key):
            continue
        near = sorted(((-score(vector, v), k, other) for k, v, other in known if k != key))
        for s, positive, _ in [n for n in near if n[2] == label][:5]:
            fits = [n for n in near if n[2] != label and -30 * s <= -100 * n[0] <= -90 * s][:10]
            found |= {(key, positive, rank, k, -s, -t) for rank, (t, k, _) in enumerate(fits, 1)}
    return found


@pytest.mark.parametrize("dimensions, limit", [(6, 16 << 20), (70, 3000)])
def test_all_pairs_give_the_same(spark, monkeypatch, dimensions, limit):
    # a small limit makes several groups of anchors
    monkeypatch.setattr(hard_negatives, "GROUP_BYTES", limit)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 4096)
    rng = random.Random(dimensions)
    centres = [[rng.gauss(0, 1) for _ in range(dimensions)] for _ in range(8)]
    vector = lambda: [x + rng.gauss(0, 0.4) for x in rng.choice(centres)]
    rows = [(k, vector(), rng.randrange(4), "mine") for k in range(900)]
    same = vector()
    rows += [(1000 + k, same, k % 3, "mine") for k in range(300)]
    rows += [(2000, None, 1, None), (2001, vector(), None, None), (None, vector(), 1, None), (2002, [None] * dimensions, 1, None)]
    rows += [(2003, [float("nan")] * dimensions, 1, None), (2004, [float("inf")] * dimensions, 1, None), (2005, vector()[:3], 1, None), (2006, [], 2, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = mine_hard_negatives(docs, F.col("vec_id") % 20 == 0).collect()
    assert len(found) > 1000
    assert sorted(map(tuple, found)) == sorted(by_brute_force(rows, lambda k: k % 20 == 0))


def test_an_empty_table_has_no_negatives(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (5, 1)])
def test_the_curve_visits_neighbours_one_after_the_other(dimensions, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions, indexing="ij"), -1).reshape(-1, dimensions)
    places = hilbert_places(cells, bits)
    along = cells[sorted(range(len(cells)), key=places.__getitem__)]
    assert len(set(places)) == len(cells)
    assert (np.abs(np.diff(along, axis=0)).sum(axis=1) == 1).all()


def test_zone_maps_bound_every_score():
    rng = np.random.default_rng(2)
    vectors, anchors = rng.integers(-300, 300, (50, 9)).astype(float), rng.integers(-300, 300, (20, 9)).astype(float)
    block = Block(np.arange(50), np.zeros(50), vectors, vectors.min(axis=0), vectors.max(axis=0))
    least, most = block.score_range(anchors)
    scores = anchors @ vectors.T
    assert (least <= scores.min(axis=1)).all() and (scores.max(axis=1) <= most).all()


def test_products_stay_exact_whatever_their_size():
    for size in (10, 10**5, 10**9, 10**12):
        a = np.array([[size + 1, -size], [3, size - 1]], float)
        wanted = [[sum(int(x) * int(y) for x, y in zip(r, s)) for s in a] for r in a]
        assert exact_products(a, a).tolist() == [[min(max(v, LOWEST + 1), 2**63 - 1) for v in row] for row in wanted]


def test_the_best_of_a_window_are_ordered_by_score_and_id():
    best = Best(2, 2)
    best.add(np.array([0, 0, 1]), np.array([5, 7, 1]), np.array([3, 9, 4]))
    best.add(np.array([0, 0]), np.array([7, 6]), np.array([8, 1]))
    assert list(zip(best.window, best.score, best.id)) == [(0, 7, 8), (0, 7, 9), (1, 1, 4)]
    assert best.least.tolist() == [7, LOWEST]
