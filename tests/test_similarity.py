"""Correlations of daily changes, against one pair at a time."""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
import pytest

from tickline.operators.similarity import correlations, similar_symbols

CHANGES = "symbol string, day date, change double"


def made_up_series(seed: int, symbols: int, days: int) -> np.ndarray:
    """Random changes with gaps; some rows are constant, partly constant, or have one huge value."""
    rng = np.random.default_rng(seed)
    rows = rng.normal(0, 0.02, (symbols, days)) + rng.normal(0, 0.02, days)
    rows[rng.random(rows.shape) < 0.2] = math.nan
    rows[0] = 0.0
    rows[1, : days // 2] = 0.01
    rows[2, 3] = 1e9
    rows[3] = -2 * rows[4]
    return rows


def one_by_one(x: np.ndarray, y: np.ndarray, min_days: int) -> tuple[float, int]:
    both = [(a, b) for a, b in zip(x, y) if not math.isnan(a) and not math.isnan(b)]
    if len(both) < min_days or len({a for a, _ in both}) < 2 or len({b for _, b in both}) < 2:
        return math.nan, len(both)
    return float(np.corrcoef(np.array(both).T)[0, 1]), len(both)


def test_products_agree_with_single_pairs():
    rows = made_up_series(5, 12, 60)
    rows[5, 30:] = math.nan  # shares with row 1 only days on which that is constant
    found, days = correlations(rows, rows, 20)
    for i in range(len(rows)):
        for j in range(len(rows)):
            want, shared = one_by_one(rows[i], rows[j], 20)
            assert days[i, j] == shared
            assert found[i, j] == pytest.approx(want, abs=1e-9, nan_ok=True), (i, j)
    assert math.isnan(found[1, 5]) and np.isnan(found[0]).all()


@pytest.mark.parametrize("blocks", [1, 4])
def test_blocks_do_not_change_the_ranking(spark, blocks):
    rows = made_up_series(9, 15, 40)
    rows[7] = rows[8] = rows[6]  # ties
    names = [f"S{i}" for i in range(14)] + ["é"]
    start = date(2024, 1, 1)
    changes = [(n, start + timedelta(days=d), float(v)) for n, row in zip(names, rows) for d, v in enumerate(row) if not math.isnan(v)]
    got = {(r.symbol, r.rank): (r.other, r.days) for r in similar_symbols(spark.createDataFrame(changes, CHANGES), 3, 20, blocks).collect()}
    want = {}
    for n, row in zip(names, rows):
        others = [(-round(r, 9), o.encode(), days) for o, other in zip(names, rows) if o != n
                  for r, days in [one_by_one(row, other, 20)] if not math.isnan(r)]
        want |= {(n, rank): (o.decode(), days) for rank, (_, o, days) in enumerate(sorted(others)[:3], 1)}
    assert got == want


def test_no_symbols(spark):
    assert similar_symbols(spark.createDataFrame([], CHANGES), 5, 20).count() == 0
