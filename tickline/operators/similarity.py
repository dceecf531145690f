"""Find, for every symbol, the others whose daily price changes move most like its own.

Comparing all symbols means a coefficient for every pair of them.  Symbols are
therefore dealt into blocks by hash, and a task compares two blocks by matrix
products over their days.  It hands on only the best few of each symbol, so what
is shuffled never grows with the number of pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Symbols in a block, about; a task holds two blocks with all their days.
BLOCK_SYMBOLS = 1024

#: Coefficients that are equal to this many decimals are ties.
TIE_DECIMALS = 9

#: Below this share of its squares a variance has lost too many digits in the products.
LEAST_VARIANCE = 1e-4

FOUND = "symbol string, other string, days bigint, correlation double, closeness double"


def blocks_for(symbols: int) -> int:
    """How many blocks to deal this many symbols into."""
    return max(1, math.ceil(symbols / BLOCK_SYMBOLS))


def pair_correlation(x: np.ndarray, y: np.ndarray) -> float:
    """Pearson's coefficient of two series over the days that both have; NaN if either is constant there."""
    both = ~(np.isnan(x) | np.isnan(y))
    x, y = x[both], y[both]
    if not both.any() or x.min() == x.max() or y.min() == y.max():
        return math.nan
    x, y = x - x.mean(), y - y.mean()
    x, y = x / np.abs(x).max(), y / np.abs(y).max()
    return float(x @ y / math.sqrt((x @ x) * (y @ y)))


def correlations(left: np.ndarray, right: np.ndarray, min_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Coefficient and number of shared days of every row of ``left`` with every row of ``right``.

    A row is a series with NaN where it has no value.  The coefficient is NaN for
    fewer than ``min_days`` shared days.  Pairs that are nearly constant over their
    shared days are computed again one by one, since the products are too coarse
    for them.
    """

    def prepared(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        known = ~np.isnan(rows)
        flat = np.nanmin(rows, axis=1) == np.nanmax(rows, axis=1)
        centred = rows - np.nanmean(rows, axis=1, keepdims=True)
        return np.where(known, centred / np.nanmax(np.abs(centred), axis=1, keepdims=True), 0.0), known.astype(float), flat

    with np.errstate(all="ignore"):
        x, in_x, flat_x = prepared(left)
        y, in_y, flat_y = prepared(right)
        days = in_x @ in_y.T
        sum_x, sum_y = x @ in_y.T, in_x @ y.T
        squares_x, squares_y = days * ((x * x) @ in_y.T), days * (in_x @ (y * y).T)
        var_x, var_y = squares_x - sum_x**2, squares_y - sum_y**2
        found = (days * (x @ y.T) - sum_x * sum_y) / np.sqrt(var_x * var_y)
        exact = (var_x > LEAST_VARIANCE * squares_x) & (var_y > LEAST_VARIANCE * squares_y)
        compared = (days >= min_days) & ~flat_x[:, None] & ~flat_y[None, :]
        for i, j in np.argwhere(compared & ~exact):
            found[i, j] = pair_correlation(left[i], right[j])
    return np.where(compared, np.clip(found, -1.0, 1.0), math.nan), days


def _best(symbols: np.ndarray, others: np.ndarray, found: np.ndarray, days: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` closest of ``others``, which are in order, for each of ``symbols``."""
    closeness = np.round(found, TIE_DECIMALS) + 0.0
    nearest = np.argsort(-closeness, axis=1, kind="stable")[:, :k]
    row = np.repeat(np.arange(len(symbols)), nearest.shape[1])
    col = nearest.ravel()
    best = pd.DataFrame({"symbol": symbols[row], "other": others[col], "days": days[row, col].astype("int64"),
                         "correlation": found[row, col], "closeness": closeness[row, col]})
    return best[np.isfinite(best["correlation"])]


def similar_symbols(changes: DataFrame, k: int, min_days: int, blocks: int = 1) -> DataFrame:
    """The ``k`` symbols most like each symbol by the correlation of their daily changes.

    ``changes`` has one ``change`` per ``symbol`` and ``day``.  Only days on which
    both symbols changed count, and there must be ``min_days`` of them.  Pairs
    without a coefficient, such as those with a constant series, are left out.
    """
    dated = F.struct(F.unix_date("day").alias("day"), "change")
    series = changes.groupBy("symbol").agg(F.collect_list(dated).alias("s")).select(
        "symbol", F.col("s.day").alias("days"), F.col("s.change").alias("changes"),
        F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int").alias("block"))
    met = series.withColumn("with", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    pairs = met.select("symbol", "days", "changes", "block", F.least("block", "with").alias("a"), F.greatest("block", "with").alias("b"))

    def compare(pair: tuple[int, int], rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("symbol", key=lambda s: s.map(lambda text: text.encode()))
        calendar = np.unique(np.concatenate(rows["days"].to_list()))
        table = np.full((len(rows), len(calendar)), math.nan)
        for line, days, values in zip(table, rows["days"], rows["changes"]):
            line[np.searchsorted(calendar, days)] = values
        symbols, block = rows["symbol"].to_numpy(dtype=object), rows["block"].to_numpy()
        left, right = block == pair[0], block == pair[1]
        found, days = correlations(table[left], table[right], min_days)
        if pair[0] == pair[1]:
            # a symbol is not compared with itself, and a pair has one coefficient
            upper = np.triu(found, 1)
            found = upper + upper.T
            np.fill_diagonal(found, math.nan)
            return _best(symbols, symbols, found, days, k)
        return pd.concat([_best(symbols[left], symbols[right], found, days, k),
                          _best(symbols[right], symbols[left], found.T, days.T, k)])

    closest = Window.partitionBy("symbol").orderBy(F.col("closeness").desc(), "other")
    ranked = pairs.groupBy("a", "b").applyInPandas(compare, FOUND).withColumn("rank", F.row_number().over(closest))
    return ranked.where(F.col("rank") <= F.lit(k)).select("symbol", "rank", "other", "days", "correlation")
