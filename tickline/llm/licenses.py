"""Recognise licences in texts by their sentences.

Texts are normalised and searched for known licence sentences, whatever marks
stand inside them ("v. 2.0", "Foo, Inc.").  The sequence of their identifiers is
then matched against ordered rules, each of which lists the sentences that make
up one licence.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_GNU = r"(?:licensed under|under the terms of) (?:the )?gnu {} public license(?:,? as published by the free software foundation)?[,;:]? (?:either )?version (\d(?:\.\d)?)"
_LATER = r"(?: of the license)?,? or (?:later|(?:\(?at your option\)?,? )?any later version)"

_GNU_VERSION = r"(?:,? version|,?)[ -]?v?\.?(\d(?:\.[1-9])?)(?:\.0)?"
_VERSION = r"(?: -)?(?:,? version)?[ -]?v?\.? ?(\d\.\d)"

#: Short names of licences, which count in "released under ..." and as headings.
NAMES = [
    ("AGPL-{0}", r"(?:agpl|affero general public license)" + _GNU_VERSION),
    ("LGPL-{0}", r"(?:lgpl|(?:lesser|library) general public license)" + _GNU_VERSION),
    ("GPL-{0}", r"(?:gpl|general public license)" + _GNU_VERSION),
    ("Apache-{0}", r"apache(?: software)?(?: license)?" + _VERSION),
    ("MPL-{0}", r"(?:mpl|mozilla public license)" + _VERSION),
    ("EPL-{0}", r"(?:epl|eclipse public license)" + _VERSION),
    ("BSL-{0}", r"(?:bsl|boost software license)" + _VERSION),
    ("CC0-{0}", r"(?:cc0|creative commons zero)" + _VERSION + "(?: universal)?"),
    ("BSD-{0}-Clause", r"(?:bsd[ -])?([0234])[ -]clause(?: bsd)?"),
    ("MIT-name", r"mit"),
    ("ISC-name", r"isc"),
    ("Unlicense-name", r"unlicense"),
]
_UNDER = r"\b(?:licensed|released|distributed|available|published|provided) under (?:the )?(?:terms of )?(?:the )?(?:gnu )?"

#: Known licence sentences: identifier and pattern, after normalisation.  ``{0}`` takes the pattern's first group, a version.
SENTENCES = [
    ("SPDX:{0}", r"(?i:spdx-license-identifier): ?(\(*[\w.+:-]+\)*(?: (?:AND|OR|WITH) \(*[\w.+:-]+\)*)*)"),
    ("Apache-{0}", r"licensed under (?:the )?apache license,? version (\d(?:\.\d)?)"),
    ("GPL-{0}-or-later", _GNU.format("general") + _LATER),
    ("GPL-{0}", _GNU.format("general")),
    ("LGPL-{0}-or-later", _GNU.format("(?:lesser|library) general") + _LATER),
    ("LGPL-{0}", _GNU.format("(?:lesser|library) general")),
    ("AGPL-{0}-or-later", _GNU.format("affero general") + _LATER),
    ("AGPL-{0}", _GNU.format("affero general")),
    ("MPL-{0}", r"subject to the (?:terms of the )?mozilla public license,? v(?:ersion|\.)? ?(\d(?:\.\d)?)"),
    ("CC-BY-NC-SA-{0}", r"licensed under (?:an? |the )?(?:cc by-nc-sa|creative commons attribution-noncommercial-sharealike) (\d\.\d)"),
    ("CC-BY-NC-ND-{0}", r"licensed under (?:an? |the )?(?:cc by-nc-nd|creative commons attribution-noncommercial-noderivatives) (\d\.\d)"),
    ("CC-BY-NC-{0}", r"licensed under (?:an? |the )?(?:cc by-nc|creative commons attribution-noncommercial) (\d\.\d)"),
    ("CC-BY-SA-{0}", r"licensed under (?:an? |the )?(?:cc by-sa|creative commons attribution-sharealike) (\d\.\d)"),
    ("CC-BY-ND-{0}", r"licensed under (?:an? |the )?(?:cc by-nd|creative commons attribution-noderivatives) (\d\.\d)"),
    ("CC-BY-{0}", r"licensed under (?:an? |the )?(?:cc by|creative commons attribution) (\d\.\d)"),
    ("MIT-name", r"(?:licensed|released) under (?:the )?(?:terms of the )?mit license"),
    ("MIT-grant", r"permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("MIT-notice", r"the above copyright notice and this permission notice shall be included in all copies"),
    ("ISC-grant", r"permission to use, copy, modify,? and(?:/or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("Unlicense-grant", r"this is free and unencumbered software released into the public domain"),
    ("BSD-grant", r"redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-source", r"redistributions of source code must retain the above copyright notice"),
    ("BSD-binary", r"redistributions in binary form must reproduce the above copyright notice"),
    ("BSD-name", r"neither the name of .{1,400}? may be used to endorse or promote products derived from this software"),
    ("As-is", r"(?:software|work) is provided \W?as is\W?,? (?:without warranty|and the author disclaims)|provided by the copyright holders and contributors \W?as is"),
    ("Reserved", r"all rights reserved"),
    *((name + "-or-later", _UNDER + pattern + r"(?:\+| or later| or any later version)") for name, pattern in NAMES[:3]),
    *((name, _UNDER + pattern + r"(?! ?\.?\w*\d)\b") for name, pattern in NAMES),
]

#: Ordered rules: a licence and the sentences it consists of, others may lie between; longer rules come first.
RULES = [
    ("BSD-3-Clause", ["BSD-grant", "BSD-source", "BSD-binary", "BSD-name"]),
    ("BSD-2-Clause", ["BSD-grant", "BSD-source", "BSD-binary"]),
    ("MIT", ["MIT-grant", "MIT-notice"]),
    ("MIT", ["MIT-name"]),
    ("ISC", ["ISC-grant", "As-is"]),
    ("ISC", ["ISC-name"]),
    ("Unlicense", ["Unlicense-name"]),
    ("Unlicense", ["Unlicense-grant"]),
    ("All-Rights-Reserved", ["Reserved"]),
]

_HEADINGS = [(name, re.compile(r"(?:the )?(?:gnu )?" + pattern + r"(?: license)?(?: \(\w+\))?(?:[ ,-]+(?:\d+ )?[a-z]+(?: \d+\w*,)? \d{4})?(?: <?https?://\S+)?\.?")) for name, pattern in NAMES]
#: Paragraphs beyond this length are no headings.
_HEADING_LENGTH = 120
_PATTERNS = [(name, re.compile(pattern)) for name, pattern in SENTENCES]
#: Every known sentence has one of these.
_CUE = re.compile(r"licen[sc]|permission|copyright|rights\W+reserved|redistribution|warrant|endorse|as\W+is|gpl|cc0|clause|unencumbered|(?:terms\W+of|under)\W+(?:the\W+)?(?:mit|isc|apache|[me]pl|bsl)\b", re.I)
#: Comment marks at the start of a line.
_MARGIN = re.compile(r"^[ \t]*[/*#;%<>|!-]+", re.M)
_PARAGRAPH = re.compile(r"\n\s*\n")
_SENTENCE = re.compile(r"\S.*?(?:[.:;!?](?= )|$)")
#: Names that need no rule, since one sentence with a version states the licence.
_STATED = re.compile(r"(?:SPDX:|(?:Apache|[AL]?GPL|[ME]PL|BSL|CC0|CC-[A-Z-]+)-\d|BSD-\d-Clause)")


def license_sentences(text: str) -> list[str]:
    """Identifiers of the known licence sentences of a text, in order; ``Unknown`` for others that name a licence."""
    if not _CUE.search(text):
        return []
    # the one letter whose lower case is longer would shift all places after it
    text = _MARGIN.sub("", text).replace("\u0130", "I")
    paragraphs = [" ".join(part.split()) for part in _PARAGRAPH.split(text)]
    written = " ".join(paragraphs)
    plain = written.lower().replace("licence", "license")
    hits = {}
    for name, pattern in _PATTERNS:
        # identifiers of SPDX tags keep their case
        for m in pattern.finditer(written if name.startswith("SPDX:") else plain):
            # of several readings of the same words, the first listed is the most specific
            hits.setdefault(m.start(), (m.end(), name.format(*m.groups()).rstrip(".")))
    begin = 0
    for paragraph in paragraphs:
        end = begin + len(paragraph)
        for name, pattern in _HEADINGS if len(paragraph) <= _HEADING_LENGTH else []:
            if m := pattern.fullmatch(plain, begin, end):
                hits.setdefault(begin, (end, name.format(*m.groups())))
        begin = end + 1
    starts = sorted(hits)
    ends = list(accumulate((hits[k][0] for k in starts), max))
    found, begin = [(k, hits[k][1]) for k in starts], 0
    for paragraph in paragraphs:
        end = begin + len(paragraph)
        for m in _SENTENCE.finditer(plain[begin:end]):
            before = bisect_left(starts, begin + m.end())
            if "license" in m[0] and not (before and ends[before - 1] > begin + m.start()):
                found.append((begin + m.start(), "Unknown"))
        begin = end + 1
    return [name for _, name in sorted(found)]


def _stated(sentence: str) -> list[str]:
    """The licences that a single sentence states: all parts of an SPDX expression, each with its exception."""
    if not _STATED.match(sentence):
        return []
    return [part.strip("()") for part in re.split(" (?:AND|OR) ", sentence.removeprefix("SPDX:"))]


def licenses_of(sentences: list[str]) -> list[str]:
    """The licences that a sequence of sentence identifiers amounts to, in order of their first sentence."""
    found = [(k, name) for k, s in enumerate(sentences) for name in _stated(s)]
    left = dict(enumerate(sentences))
    for name, rule in RULES:
        while True:
            places, at = [], -1
            for wanted in rule:
                at = next((k for k, s in left.items() if k > at and s == wanted), None)
                if at is None:
                    break
                places.append(at)
            if len(places) < len(rule):
                break
            found.append((places[0], name))
            for k in places:
                del left[k]
    return list(dict.fromkeys(name for _, name in sorted(found, key=lambda place: place[0])))


def find_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``license_sentences`` (identifiers in order) and ``licenses`` (names, each once).

    Every row stays; a null text, or one without licence sentences, has empty
    arrays.  Columns named like an added one are replaced.
    """
    docs = docs.drop("license_sentences", "licenses")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), "license_sentences array<string>, licenses array<string>"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sentences = [license_sentences(content or "") for content in batch.column(text).to_pylist()]
            kind = pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sentences, kind), pa.array([licenses_of(s) for s in sentences], kind)], [*batch.schema.names, "license_sentences", "licenses"])

    return docs.mapInArrow(scan, schema)
