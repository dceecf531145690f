"""Encode texts with a byte-pair tokenizer that marks word ends, and decode its ids.

Such a tokenizer lower-cases a text, drops its white space, and cuts the rest
into words.  Within a word, the two neighbouring parts whose merge ranks first
become one part, again and again.  A word is held as a contiguous row of parts
beside a row of ranks, one for each boundary between two parts.  The smallest
rank is found by a scan, its boundary is deleted, and the ranks beside it are
looked up anew.  Words of the same length go through these steps together, each
losing one boundary a step.  Scans suit short words, which nearly all are; those
beyond ``SHORT`` bytes take the smallest rank from a heap instead.  The ids of
words seen before are remembered, up to a bound.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tickline.llm.tokens import byte_letters
from tickline.llm.words import slices

SHORT = 64
REMEMBERED_WORDS = 1_000_000
#: Rank of two parts that never merge.
NEVER = 1 << 31
#: Characters below this have the same properties in every Unicode version that libraries carry.
SETTLED = 0x530


class WordBpe:
    """A tokenizer given as the text of its JSON file.

    Raises ``ValueError`` if the file asks for anything but the steps above.
    """

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        model, added = spec["model"], spec.get("added_tokens", [])
        steps = [s["type"] for s in (spec["normalizer"] or {}).get("normalizers", [])]
        split, *rest = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        plain = not any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in added)
        known = steps == ["NFC", "Replace", "Lowercase"] and split.get("behavior") == "Removed" and [s["type"] for s in rest] == ["ByteLevel"]
        if not known or not plain or model["type"] != "BPE" or not model["end_of_word_suffix"] or spec["decoder"]:
            raise ValueError("a lower-casing byte-pair tokenizer with marked word ends is needed")
        end, vocabulary, self.byte_of = model["end_of_word_suffix"], model["vocab"], byte_letters()
        letter = {byte: c for c, byte in self.byte_of.items()}
        self.inner = np.array([vocabulary[letter[b]] for b in range(256)])
        self.last = np.array([vocabulary[letter[b] + end] for b in range(256)])
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merged = np.array([vocabulary[a + b] for a, b in merges])
        pairs = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges])
        self.order = np.argsort(pairs)
        self.pairs = pairs[self.order]
        self.rank_of = {pair: rank for rank, pair in enumerate(pairs.tolist())}

        self.special = {t["content"]: t["id"].to_bytes(4, "little") for t in added}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.settled = re.compile(f"[\\0-{chr(SETTLED - 1)}]*")
        self.words = re.compile(_spelled_out(split["pattern"]["Regex"]))
        # the library's own steps, for texts with characters that not all Unicode tables agree on
        self.library = Tokenizer.from_str(tokenizer)
        self.remembered: dict[str, bytes] = {}
        names = {i: token for token, i in vocabulary.items()} | {t["id"]: t["content"] for t in added}
        self.tokens = pa.array([names.get(i) for i in range(max(names) + 1)], pa.string())

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.order[at], NEVER)

    def _merge_short(self, words: list[str], data: np.ndarray) -> Iterator[tuple[str, bytes]]:
        """Words of equal length, their bytes a row each, and the ids of their parts when no boundary can go any more."""
        parts, names = self.inner[data], np.array(words, dtype=object)
        parts[:, -1] = self.last[data[:, -1]]
        ranks = self._ranks(parts[:, :-1], parts[:, 1:])
        while len(names):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(names), int)
            least = ranks[np.arange(len(names)), at] if ranks.shape[1] else np.full(len(names), NEVER)
            done = least == NEVER
            width, ids = 4 * parts.shape[1], parts[done].astype("<u4").tobytes()
            yield from ((name, ids[k * width : (k + 1) * width]) for k, name in enumerate(names[done]))
            names, parts, ranks, at, least = names[~done], parts[~done], ranks[~done], at[~done], least[~done]
            row = np.arange(len(names))
            parts[row, at] = self.merged[least]
            rest = np.arange(parts.shape[1] - 1)
            parts = np.take_along_axis(parts, rest + (rest > at[:, None]), axis=1)
            ranks = np.take_along_axis(ranks, rest[:-1] + (rest[:-1] >= at[:, None]), axis=1)
            for beside, fresh in ((at, at < len(rest) - 1), (at - 1, at > 0)):
                k, i = row[fresh], beside[fresh]
                ranks[k, i] = self._ranks(parts[k, i], parts[k, i + 1])

    def _merge_long(self, word: bytes) -> bytes:
        """The same for a word of any length: a heap finds the smallest rank, links tell which parts are still there."""
        parts = [*self.inner[list(word[:-1])].tolist(), int(self.last[word[-1]])]
        after, before, heap = [*range(1, len(parts) + 1)], [*range(-1, len(parts) - 1)], []

        def note(a: int, b: int) -> None:
            if a >= 0 and b < len(parts) and (rank := self.rank_of.get(parts[a] << 32 | parts[b])) is not None:
                heapq.heappush(heap, (rank, a, b, parts[a], parts[b]))

        for a in range(len(parts) - 1):
            note(a, a + 1)
        while heap:
            rank, a, b, left, right = heapq.heappop(heap)
            if after[a] == b and parts[a] == left and parts[b] == right:
                parts[a], parts[b] = int(self.merged[rank]), None
                after[a] = after[b]
                if after[a] < len(parts):
                    before[after[a]] = a
                note(before[a], a)
                note(a, after[a])
        return np.array([p for p in parts if p is not None], "<u4").tobytes()

    def _ids(self, words: set[str]) -> dict[str, bytes]:
        """The ids of these and other words."""
        known = self.remembered
        if len(known) + len(words) > REMEMBERED_WORDS:
            known.clear()
        by_length = defaultdict(list)
        for word in [w for w in words if w not in known]:
            data = word.encode()
            by_length[min(len(data), SHORT + 1)].append((word, data))
        for length, group in by_length.items():
            names, data = zip(*group)
            if length <= SHORT:
                known.update(self._merge_short(list(names), np.frombuffer(b"".join(data), np.uint8).reshape(-1, length)))
            else:
                known.update((name, self._merge_long(word)) for name, word in group)
        return known

    def _words(self, text: str) -> list[str]:
        composed = unicodedata.normalize("NFC", text)
        if self.settled.fullmatch(composed):
            # letter by letter, so a capital sigma has one lower case wherever it stands
            return self.words.findall(composed.replace("Σ", "σ").lower())
        pieces = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
        return [bytes(map(self.byte_of.__getitem__, letters)).decode() for letters, _ in pieces]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit integers; names of special tokens become those tokens."""
        parts = [self.specials.split(text) if self.special else [text] for text in texts]
        words = [[self._words(part) for part in text[::2]] for text in parts]
        distinct = {word for text in words for part in text for word in part}
        ids = self._ids(distinct)
        found = []
        for text, names in zip(words, parts):
            out = [b"".join(map(ids.__getitem__, text[0]))]
            for name, part in zip(names[1::2], text[1:]):
                out += [self.special[name], *map(ids.__getitem__, part)]
            found.append(b"".join(out))
        for word in [w for w in distinct if len(w) > SHORT]:
            del ids[word]
        return found

    def decode(self, ids: pa.Array) -> pa.Array:
        """For each value of a binary array of ids, its tokens joined by single spaces; unknown ids are left out."""
        ends = np.cumsum([0, *(pc.fill_null(pc.binary_length(ids), 0).to_numpy() // 4)])
        flat = np.frombuffer(b"".join(v.as_py() or b"" for v in ids), "<u4").astype(np.int64)
        known = np.flatnonzero(np.isin(flat, np.flatnonzero(self.tokens.is_valid())))
        ends = np.searchsorted(known, ends)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), self.tokens.take(pa.array(flat[known]))), " ")


def _spelled_out(pattern: str) -> str:
    """A pattern with the settled characters of its classes listed, which the quicker engine can read."""
    for name in (r"\p{L}", r"\p{N}", r"\s"):
        members = "".join(c for c in map(chr, range(SETTLED)) if regex.match(name, c))
        pattern = pattern.replace(name, re.escape(members))
    return pattern


@lru_cache(maxsize=2)
def word_bpe(tokenizer: str) -> WordBpe:
    """The tokenizer of a JSON text, made once in each process."""
    return WordBpe(tokenizer)


def read_word_bpe(path: str) -> str:
    """The text of a tokenizer file, checked to be one that this module can follow."""
    text = Path(path).read_text(encoding="utf-8")
    word_bpe(text)
    return text


def _with_column(docs: DataFrame, source: str, name: str, kind: str, make: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """``docs`` with a column made from ``source`` on the executors, a bounded slice of it at a time."""
    kept = [c for c in docs.columns if c != name]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, source):
                columns = [part.column(c) for c in kept]
                yield pa.RecordBatch.from_arrays([*columns, make(part.column(source))], [*kept, name])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in kept]
    return docs.mapInArrow(run, ", ".join([*fields, f"`{name}` {kind}"]))


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of every whole text, as little-endian 32-bit integers in a binary column.

    ``tokenizer`` comes from ``read_word_bpe``.  Null, empty and blank texts have
    no ids.  A column that is called ``ids`` already is replaced; every row and
    all other columns stay.
    """
    return _with_column(docs, text, ids, "binary", lambda texts: pa.array(word_bpe(tokenizer).encode(pc.fill_null(texts, "").to_pylist()), pa.binary()))


def decode_ids(docs: DataFrame, tokenizer: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text of every row's ids: its tokens, word ends marked, joined by single spaces.

    Null and empty ids give an empty text.  A column that is called ``text``
    already is replaced; every row and all other columns stay.
    """
    return _with_column(docs, ids, text, "string", word_bpe(tokenizer).decode)
