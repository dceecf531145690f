"""Which languages a text is written in, and in what proportions.

Every language has a distribution over hashed runs of three bytes, learned from
labelled texts.  A text is taken as a mixture of languages: expectation
maximisation estimates its proportions, and the set of languages is the one
whose likelihood, less a penalty for each further language, is largest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickline.llm.words import byte_table, find_words, slices

BUCKET_BITS = 15
#: About so many labelled texts of each language are learned from.
TEXTS_PER_LANGUAGE = 5000
#: Rounds of expectation maximisation.
ROUNDS = 8
UNDETERMINED = "und"

#: Letters in lower case; everything else in ASCII counts as a space.
_LETTERS = np.array([b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256)], np.uint32)
_ANY_LETTER = byte_table(bytes(b for b in range(128) if not chr(b).isalpha()))


def _ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, bucket and count of the byte trigrams of each text that touch a letter."""
    # a space on either side, so that a single letter makes a trigram, too
    found = find_words(pc.binary_join_element_wise(" ", pc.fill_null(texts, ""), " ", ""), _ANY_LETTER)
    letters = _LETTERS[found.data]
    if len(letters) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    runs = letters[:-2] << np.uint32(16) | letters[1:-1] << np.uint32(8) | letters[2:]
    owner = np.repeat(np.arange(len(texts), dtype=np.uint32), np.diff(found.text_start))
    used = (runs != 0x202020) & (owner[:-2] == owner[2:])
    bucket = (runs[used] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
    keys = np.sort(owner[:-2][used] << np.uint32(BUCKET_BITS) | bucket)
    first = np.flatnonzero(np.diff(keys, prepend=np.int64(-1)))
    return keys[first] >> BUCKET_BITS, keys[first] & ((1 << BUCKET_BITS) - 1), np.diff(first, append=len(keys))


@dataclass
class LanguageModel:
    """Log-probability of every bucket (row) in every language (column)."""

    names: list[str]
    log_chance: np.ndarray


def learn_languages(labelled: DataFrame, text: str = "text", language: str = "lang", per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from texts with a known language; others are ignored.

    About ``per_language`` texts of each language are used, picked by hash.
    """
    labelled = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(F.col(text).alias("text"), F.col(language).alias("lang"))
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0)))
    names = sorted(sizes)
    share = F.create_map(*(F.lit(x) for name in names for x in (name, min(1.0, per_language / sizes[name]))))
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                owner, bucket, n = _ngrams(part.column("text"))
                number = np.array([names.index(x) for x in part.column("lang").to_pylist()])
                keys, where = np.unique(number[owner] << BUCKET_BITS | bucket, return_inverse=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.bincount(where, n, len(keys)).astype(np.int64))], ["key", "n"])

    counts = np.full(len(names) << BUCKET_BITS, 0.1)
    for row in sample.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).collect():
        counts[row.key] += row.n
    counts = counts.reshape(len(names), -1)
    return LanguageModel(names, np.log(counts / counts.sum(axis=1, keepdims=True)).T)


def _proportions(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """The share of each language in each text; zeros for a text without letters."""
    owner, bucket, n = _ngrams(texts)
    shares = np.zeros((len(texts), len(model.names)))
    if not len(owner) or not model.names:
        return shares
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    present, row = owner[first], np.repeat(np.arange(len(first)), np.diff(first, append=len(owner)))
    logs = model.log_chance[bucket]
    best = logs.max(axis=1, keepdims=True)
    chance, total = np.exp(logs - best), np.add.reduceat(n, first)[:, None]

    def fit(mixture: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
        """The mixture after some rounds, and the log-likelihood of each text before the last."""
        for _ in range(rounds):
            parts = chance * mixture[row]
            whole = parts.sum(axis=1)
            mixture = np.add.reduceat(parts * (n / whole)[:, None], first) / total
        return mixture, np.add.reduceat(n * np.log(whole), first)

    everything, _ = fit(np.full((len(first), len(model.names)), 1 / len(model.names)), ROUNDS)
    rank = np.argsort(np.argsort(-everything, axis=1), axis=1)
    chosen, least = None, None
    for size in range(1, len(model.names) + 1):
        start = np.where(rank < size, everything + 1e-6, 0)
        mixture, likelihood = fit(start / start.sum(axis=1, keepdims=True), 1 if size == 1 else ROUNDS // 2)
        penalised = likelihood - size * np.log(total[:, 0])
        better = np.ones(len(first), bool) if chosen is None else penalised > least
        chosen = mixture if chosen is None else np.where(better[:, None], mixture, chosen)
        least = penalised if least is None else np.maximum(least, penalised)
        if not better.any():
            break
    shares[present] = chosen
    return shares


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with the languages of each text; every row stays.

    Added columns, which replace columns of the same names: ``languages``, structs
    of name and share in falling order; ``lang_pred``, the first of them; and
    ``score``, its share.  A null text, one without letters, or any text when no
    language was learned is ``und`` with a score of 0.
    """
    docs = docs.drop("languages", "lang_pred", "score")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), "languages array<struct<name: string, share: double>>"])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.names, ""])
        for batch in batches:
            for part in slices(batch, text):
                contents = part.column(text)
                shares = _proportions(contents, shared.value)
                # bytes beyond ASCII may be signs other than letters
                plain = find_words(contents, byte_table(bytes(b for b in range(256) if not chr(b).isalpha() or b > 127))).counts == 0
                for k in np.flatnonzero(plain):
                    if not any(c.isalpha() for c in contents[int(k)].as_py() or ""):
                        shares[k] = 0
                order = np.argsort(-shares, axis=1, kind="stable")
                found = [[{"name": str(names[k]), "share": float(s[k])} for k in o if s[k] > 0] for o, s in zip(order, shares)]
                kinds = pa.list_(pa.struct([("name", pa.string()), ("share", pa.float64())]))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, kinds)], [*part.schema.names, "languages"])

    top: Column = F.get("languages", F.lit(0))
    return docs.mapInArrow(identify, schema).withColumns({"lang_pred": F.coalesce(top["name"], F.lit(UNDETERMINED)), "score": F.least(F.coalesce(top["share"], F.lit(0.0)), F.lit(1.0))})
