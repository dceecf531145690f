"""Words of Arrow text columns, found and hashed with NumPy.

Texts are handled as UTF-8 bytes.  A 256-entry table tells which bytes belong
to words, so a word is a run of such bytes within one text.  Every word gets a
64-bit hash; runs of words get hashes combined from those.  Work goes through a
record batch in slices of bounded text size; only a single text larger than a
slice makes a slice larger.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def byte_table(separators: bytes) -> np.ndarray:
    """True for every byte that is part of a word, given the bytes that are not."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


#: Words separated by ASCII white space.
SPACED = byte_table(bytes([0x20, *range(0x09, 0x0E)]))
#: Words of ASCII letters and digits and of any character beyond ASCII.
ALPHANUMERIC = byte_table(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if fold_case:
        codes[ord("A") : ord("Z") + 1] += np.uint64(32)
    return mix(codes + np.uint64(1))


_powers: list[np.ndarray] = []


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash multiplier and of its inverse modulo 2**64."""
    if not _powers or len(_powers[0]) < n:
        inverse = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))
        _powers[:] = [np.cumprod(np.append(np.uint64(1), np.full(max(n, SLICE_BYTES), m))) for m in (_MULTIPLIER, inverse)]
    return _powers[0][:n], _powers[1][:n]


@dataclass
class Words:
    """Words of consecutive texts: byte spans, and ``first[i]:first[i+1]`` are those of text i."""

    data: np.ndarray
    text_start: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """A 64-bit hash of each word, blind to the case of A-Z when ``fold_case``."""
        power, inverse = _power_tables(len(self.data) + 1)
        total = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_byte_codes(fold_case)[self.data] * power[:-1], out=total[1:])
        return mix((total[self.end] - total[self.start]) * inverse[self.start])

    def left(self) -> np.ndarray:
        """For each word, how many words its text has from there on."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self.start))


def find_words(texts: pa.Array, in_word: np.ndarray) -> Words:
    """Words of each text; a null text has none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data and offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = in_word[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    begins[borders] = inside[borders]
    ends[borders - 1] = inside[borders - 1]
    start = np.flatnonzero(begins)
    return Words(data, offsets, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def run_hashes(words: np.ndarray, length: int, lane: int = 0) -> np.ndarray:
    """Hash of every run of ``length`` consecutive entries; ``lane`` picks one of several independent hashes."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    multiplier = int(mix(np.array([2 * lane + 1], dtype=np.uint64))[0]) | 1
    part, size, total, done = mix(words + np.uint64(lane)), 1, None, 0
    while True:  # runs of 1, 2, 4, ... entries, joined as the binary digits of the length tell
        if length & size:
            ahead = part[done : done + n]
            total = ahead.copy() if total is None else total * np.uint64(pow(multiplier, size, 1 << 64)) + ahead
            done += size
        if 2 * size > length:
            return mix(total)
        part = part[:-size] * np.uint64(pow(multiplier, size, 1 << 64)) + part[size:]
        size *= 2


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in consecutive slices of at most ``limit`` bytes of text, or of a single text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends, begin = np.cumsum(sizes), 0
    while begin < len(batch):
        before = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(begin, end - begin)
        begin = end
