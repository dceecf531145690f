"""Find and redact personal data: e-mail and IP addresses, payment cards, phone numbers.

Strict patterns with checks (address parts, check digits, number of digits) give
the base spans, which always stay.  They miss what people write to be read by
people only, such as "jo (at) example (dot) org", and numbers without a country
code.  Generous patterns propose such spans, many of them overlapping or wrong, and
boosted trees judge each by its format and its surroundings.  The trees learn from
labelled examples that are the same for every corpus, so a text gives the same spans
wherever it stands.  A kind's threshold is the probability from which on held-out
examples are nearly all right.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickline.llm.boosting import BoostedTrees
from tickline.llm.written_forms import labelled_texts

KINDS = ["email", "ip", "card", "phone"]
#: How many examples the trees see, and the precision and probability an accepted proposal needs.
EXAMPLES = 12_000
PRECISION, LEAST_CHANCE = 0.99, 0.9

_LOCAL = "".join(map(chr, [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)])) + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_LOOSE_NUMBER = re.compile(r"[+(]?[0-9](?:[ ().\-/]{0,3}[0-9]){6,}")
_LOOSE_IP = re.compile(r"(?<![0-9])[0-9]{1,3}(?:(?: ?[(\[](?:\.|dot)[)\]] ?| ?\. ?| dot )[0-9]{1,3}){3}(?![0-9])", re.I)
_AT = re.compile(r" ?@ ?| ?[(\[]at[)\]] ?| at ", re.I)
_LOOSE_DOMAIN = re.compile(r"[\w-]+(?:(?:\.| ?[(\[](?:\.|dot)[)\]] ?| dot )[\w-]+)+", re.I)
_HINTS = [
    re.compile(words, re.I)
    for words in (r"mail|contact|write", r"phone|tel\b|call|fax|mobile", r"card|visa", r"address|\bip\b|host|server", r"order|invoice|isbn|total|version|item|\bno\b|since|from|\bon\b")
]

Span = tuple[str, int, int]


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def check_digit_holds(number: str) -> bool:
    """The Luhn test of payment card numbers."""
    digits = [int(c) for c in reversed(number)]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def _valid(kind: str, span: str) -> bool:
    digits = _digits(span)
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in span.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and check_digit_holds(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def base_spans(text: str) -> list[Span]:
    """Spans of the strict patterns that pass their checks, by kind and start."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        # the longest run before the sign that may be a mailbox name
        begin = at - len(text[free:at]) + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at) if begin < at else None
        if domain:
            found.append(("email", begin, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    if re.search("[0-9]", text):
        for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
            found += [(kind, *m.span()) for m in pattern.finditer(text) if _valid(kind, m[0])]
    return found


def proposed_spans(text: str) -> list[Span]:
    """Spans of generous patterns, each with the kind it looks most like; they may overlap."""
    found, free = [], 0
    for sign in _AT.finditer(text):
        domain = _LOOSE_DOMAIN.match(text, sign.end())
        begin = sign.start()
        while domain and begin > free and (text[begin - 1].isalnum() or text[begin - 1] in "_.+-"):
            begin -= 1
        if begin < sign.start():
            found.append(("email", begin, domain.end()))
        free = sign.end()
    if re.search("[0-9]", text):
        found += [("ip", *m.span()) for m in _LOOSE_IP.finditer(text)]
        for number in _LOOSE_NUMBER.finditer(text):
            found.append(("card" if len(_digits(number[0])) >= 13 and number[0][0] != "+" else "phone", *number.span()))
    return found


def _features(text: str, span: Span) -> list[float]:
    kind, start, end = span
    content, digits = text[start:end], _digits(text[start:end])
    groups = re.findall("[0-9]+", content)
    lengths = [*map(len, groups), 0, 0, 0]
    return [
        KINDS.index(kind),
        len(content),
        len(digits),
        len(groups),
        max(lengths),
        *lengths[:3],
        lengths[len(groups) - 1] if groups else 0,
        content.count("."),
        content.count(" "),
        content.count("-"),
        content.count("/"),
        content.count("(") + content.count("["),
        "@" in content,
        " dot " in content.lower(),
        content[0] in "+(",
        content[0] == "0",
        len(set(digits)),
        _valid(kind, ".".join(groups) if kind == "ip" else content),
        text[start - 1 : start].isalnum(),
        text[end : end + 1].isalnum(),
        *(bool(hint.search(text, max(0, start - 20), start)) for hint in _HINTS),
    ]


@cache
def trained_judge() -> tuple[BoostedTrees, dict[str, float], dict[str, tuple[float, float]]]:
    """Trees, the probability a proposal of each kind needs, and each kind's precision and recall on unused examples.

    Half of the examples fit the trees, a quarter sets the thresholds, and the rest measures both.
    """
    features, answers, parts, wanted = [], [], [], []
    for nth, (text, true) in enumerate(labelled_texts(EXAMPLES)):
        wanted += [true[0]] if true and nth % 4 == 3 else []
        for span in proposed_spans(text):
            features.append(_features(text, span))
            answers.append(span == true)
            parts.append(nth % 4)
    features, answers, parts = np.array(features, float), np.array(answers, float), np.array(parts)
    trees = BoostedTrees().fit(features[parts < 2], answers[parts < 2])
    chance, thresholds, measured = trees.chance(features), {}, {}
    for k, kind in enumerate(KINDS):
        known, unused = ((features[:, 0] == k) & (parts == part) for part in (2, 3))
        order = np.argsort(-chance[known])
        precise = np.flatnonzero(np.cumsum(answers[known][order]) / np.arange(1, len(order) + 1) >= PRECISION)
        thresholds[kind] = max(LEAST_CHANCE, float(chance[known][order][precise[-1]])) if len(precise) else 2.0
        right = answers[unused & (chance >= thresholds[kind])]
        measured[kind] = float(right.mean()) if len(right) else 1.0, float(right.sum()) / wanted.count(kind)
    return trees, thresholds, measured


def added_spans(text: str, base: list[Span], trees: BoostedTrees, thresholds: dict[str, float]) -> list[Span]:
    """Accepted proposals that overlap neither a base span nor a likelier proposal."""
    ordered = sorted(base, key=lambda s: s[1])
    starts, reach = [s[1] for s in ordered], [0, *accumulate((s[2] for s in ordered), max)]
    new = [s for s in proposed_spans(text) if reach[bisect_left(starts, s[2])] <= s[1]]
    chances = trees.chance(np.array([_features(text, s) for s in new], float)) if new else ()
    kept: list[tuple[float, Span]] = []
    for span, chance in sorted(zip(new, chances), key=lambda x: x[0][1:]):
        if chance < thresholds[span[0]]:
            continue
        if kept and kept[-1][1][2] > span[1]:
            kept[-1] = max(kept[-1], (chance, span))
        else:
            kept.append((chance, span))
    return [span for _, span in kept]


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``spans`` of personal data and the ``redacted`` text; every row stays.

    ``spans`` has structs of ``kind``, ``start`` and ``end`` (in code points, end
    exclusive) and ``base`` (found by a strict pattern), ordered by kind as in
    ``KINDS``, then start.  In ``redacted``, each stretch under one or more spans is
    replaced by the kind of its first span in brackets.  A null text has no spans
    and stays null.  Columns named like an added one are replaced.
    """
    docs = docs.drop("spans", "redacted")
    trees, thresholds, _ = trained_judge()
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), "spans array<struct<kind: string, start: int, end: int, base: boolean>>, redacted string"])

    def all_spans(content: str) -> list[dict]:
        base = base_spans(content)
        new = added_spans(content, base, trees, thresholds)
        spans = sorted([(KINDS.index(k), s, e, True) for k, s, e in base] + [(KINDS.index(k), s, e, False) for k, s, e in new])
        return [{"kind": KINDS[k], "start": s, "end": e, "base": b} for k, s, e, b in spans]

    def redact(content: str, spans: list[dict]) -> str:
        parts, at = [], 0
        for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
            if span["start"] >= at:
                parts += [content[at : span["start"]], f"[{span['kind'].upper()}]"]
            at = max(at, span["end"])
        return "".join([*parts, content[at:]])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))
        for batch in batches:
            for begin in range(0, len(batch), 500):
                some = batch.slice(begin, 500)
                contents = some.column(text).to_pylist()
                spans = [all_spans(c) if c else [] for c in contents]
                redacted = [redact(c, s) if s else c for c, s in zip(contents, spans)]
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(spans, kinds), pa.array(redacted, pa.string())], [*some.schema.names, "spans", "redacted"])

    return docs.mapInArrow(find, schema)
