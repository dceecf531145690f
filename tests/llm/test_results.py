"""Corpus operators against plain Python versions, exact round trips and held-out accuracy, on texts made up here."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickline.llm import decontaminate, near_duplicates
from tickline.llm.boosting import BoostedTrees
from tickline.llm.components import connected_components
from tickline.llm.decontaminate import build_index, find_passages
from tickline.llm.languages import identify_languages, learn_languages
from tickline.llm.licenses import SENTENCES, find_licenses, license_sentences, licenses_of
from tickline.llm.near_duplicates import near_duplicate_groups
from tickline.llm.packing import place_pieces, plan_packing, tokenized_pieces
from tickline.llm.page_text import main_text
from tickline.llm.personal_data import base_spans, find_personal_data, trained_judge
from tickline.llm.preferences import format_preferences
from tickline.llm.quality import _fold, labelled_texts, likely_among, rate_quality, toxic_words
from tickline.llm.queries import default_tokenizer
from tickline.llm.repeats import remove_repeats
from tickline.llm.words import find_words, run_hashes

SPACED = re.compile(r"[^ \t-\r]+")
WORDS = [a + b for a in "ba co di fu gé ha jo ki".split() for b in "la mo ne pi ru sa to".split()]


def prose(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def corpus(spark):
    """Random texts, many of which copy, edit or quote another one."""
    rng, texts = random.Random(5), []
    for k in range(300):
        words = prose(rng, rng.choice([3, 8, 40, 90, 200])).split()
        if k > 20 and rng.random() < 0.5:
            words = texts[rng.randrange(len(texts))].split()
            for _ in range(rng.choice([0, 1, 2, 4])):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
        if k > 20 and rng.random() < 0.2:
            quoted = texts[rng.randrange(20)].split()
            words[3:3] = quoted[:45]
        texts.append(rng.choice([" ", "  ", "\n"]).join(words))
    rows = dict(enumerate(texts))
    return rows, spark.createDataFrame(list(rows.items()), "doc_id long, text string").repartition(5).cache()


def test_word_runs_hash_alike_only_if_alike():
    words = find_words(__import__("pyarrow").array(["a b a b a b c", "a b"]), np.array([b > 32 for b in range(256)])).hashes()
    runs = run_hashes(words, 3)
    assert len(set(runs)) == len({("a", "b", "a"), ("b", "a", "b"), ("a", "b", "c"), ("b", "c", "a"), ("c", "a", "b")})


@pytest.mark.parametrize("block", [4000, 5])
def test_near_duplicates_match_all_pairs(corpus, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    texts, docs = corpus
    sets = {}
    for k, text in texts.items():
        words = SPACED.findall(text.lower())
        sets[k] = {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))}
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    found = near_duplicate_groups(docs, shingle=3, percent=85).collect()
    assert {r.key: r.component for r in found} == group
    assert {r.key: r.n_shingles for r in found} == {k: len(s) for k, s in sets.items()}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{k: 0 for k in range(41)}, 100: 100, 101: 100}


def test_repeats_match_all_windows(corpus):
    texts, docs = corpus
    words = {k: SPACED.findall(t) for k, t in texts.items()}
    seen = Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    expected = {}
    for k, w in words.items():
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        expected[k] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    assert sum(n for _, n, _ in expected.values()) > 1000
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeats(docs).collect()} == expected


def test_passages_match_all_windows(spark, corpus):
    texts, docs = corpus
    rng = random.Random(8)
    items = {k: re.sub("[a-z]", lambda m: m[0].upper(), " ".join(texts[k].split()[:30])) for k in range(0, 60, 3)} | {100: "bala como", 101: "", 102: prose(rng, 30)}
    found = find_passages(build_index(docs), spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    windows = defaultdict(set)
    for k, t in items.items():
        w = re.sub('[A-Z]', lambda m: m[0].lower(), t).split()
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i : i + 10])].add(str(k))
    for row in found:
        w, hit, names = texts[row.key].split(), set(), set()
        for n in {len(x) for x in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    names |= windows[tuple(w[i : i + n])]
        assert (row.n_words, row.n_hit, row["items"]) == (len(w), len(hit), sorted(names))


@pytest.mark.parametrize("blocks", [1, 2, 100])
def test_repeated_rows_stay_however_many_blocks_a_benchmark_has(spark, corpus, monkeypatch, blocks, tmp_path):
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", 10)
    monkeypatch.setattr(decontaminate, "PASS_BLOCKS", blocks)
    texts, docs = corpus
    for _ in range(2):
        docs.where("doc_id < 20").coalesce(1).write.mode("append").parquet(str(tmp_path / "twice"))
    items = spark.createDataFrame([(k, " ".join(texts[k].split()[:12])) for k in range(5)], "item_id long, text string")
    found = find_passages(build_index(spark.read.parquet(str(tmp_path / "twice"))), items).collect()
    assert sorted(r.key for r in found) == sorted([*range(20)] * 2)
    once = {r.key: (r.n_hit, r["items"]) for r in find_passages(build_index(docs), items).collect()}
    assert all((r.n_hit, r["items"]) == once[r.key] and [h.start for h in r.hits] == sorted(h.start for h in r.hits) for r in found)


def test_slop_finds_passages_with_a_word_inserted(spark):
    docs = spark.createDataFrame([(1, "so a b c x d e f it goes"), (2, "f e d c b a")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "a b c d e f")], "item_id long, text string")
    hits = lambda slop: {r.key for r in find_passages(build_index(docs), items, slop=slop).where("n_hit > 0").collect()}
    assert hits(0) == set()
    assert hits(1) == {1}


def test_quality_figures_and_scores(spark):
    rng = random.Random(2)
    good = {k: prose(rng, 60) for k in range(60)}
    junk = {k: " ".join(w + "$$$" for w in prose(rng, 60).split()) for k in range(100, 120)}
    repeated = {200: "a b c d e f a b c d e g\nsame line\nsame line\n \n"}
    docs = spark.createDataFrame(list((good | junk | repeated).items()), "doc_id long, text string")
    rated = {r.doc_id: r for r in rate_quality(docs, docs.where("doc_id < 60").select("doc_id")).collect()}
    assert all(rated[k].kept for k in good)
    assert not any(rated[k].kept for k in junk)
    last = rated[200]
    assert (last.n_words, last.word_chars, last.n_symbols, last.n_dup_lines, last.n_repeat_words, last.base_failed) == (16, 28, 0, 1, 10, True)
    # a filter on the verdict must not make the plan explode
    assert rate_quality(docs, docs.select("doc_id")).where("kept").count() >= 60


def test_clean_texts_are_kept_whether_their_label_was_known_or_not(spark):
    rng = random.Random(12)
    docs = spark.createDataFrame([(k, prose(rng, rng.randrange(30, 200))) for k in range(400)], "doc_id long, text string")
    for known in (1, 4, 30, 200):
        kept = {r.doc_id for r in rate_quality(docs, docs.where(f"doc_id < {known}").select("doc_id")).where("kept").collect()}
        share = lambda ids: len(kept & set(ids)) / len(ids)
        assert share(range(known)) >= 0.98 and share(range(known, 400)) >= 0.98


def test_toxic_texts_are_told_by_a_few_words(spark):
    # insults made up for the test
    rng = random.Random(6)
    insults = ["zork", "blarg", "vexo", "quib"]

    def rude(n):
        words = prose(rng, n).split()
        for k, word in enumerate(rng.sample(insults, 3)):
            words[20 * k] = rng.choice(["{}", "{},", "{}$$$"]).format(word.title())
        return " ".join(words)

    rows = [(k, rude(400) if k % 4 == 0 else prose(rng, 400)) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labelled = docs.where("doc_id < 200").select("doc_id")
    rated = rate_quality(docs, labelled.where("doc_id % 4 > 0"), toxic=labelled.where("doc_id % 4 = 0")).where("doc_id >= 200").collect()
    assert {r.doc_id for r in rated if not r.kept} == set(range(200, 400, 4))


def test_scores_count_every_trusted_text(spark):
    texts = [f"{x} {y}" for x in "abcdef" for y in "abcdef" if x != y]
    picked = Counter(texts[k * k % 30] for k in range(40_000))
    nth = (F.col("id") * F.col("id") % 30 + 1).cast("int")
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.element_at(F.array(*map(F.lit, texts)), nth).alias("text"))
    rated = rate_quality(docs, docs.select("doc_id")).select("text", "score", _fold("text").alias("fold")).distinct().collect()
    folds = {r.text: r.fold for r in rated}
    ngrams = lambda text: [*text.split(), text]
    count = lambda some: Counter(g for t in some for g in ngrams(t) for _ in range(picked[t]))
    everywhere, other = count(picked), [count(t for t in picked if folds[t] != k) for k in (0, 1)]
    for r in rated:
        known = other[r.fold]
        ratios = [known[g] / known.total() * everywhere.total() / everywhere[g] for g in ngrams(r.text)]
        assert r.score == pytest.approx(sum(math.log((x + 1) / 2) for x in ratios) / 3, abs=1e-5)


def test_toxic_words_come_from_every_labelled_text(spark):
    # insults made up for the test
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), F.expr("if(id % 2 = 0 and id % 7 < 3, 'zork you', if(id % 1001 = 0, 'zork', 'you'))").alias("text"))
    known = labelled_texts(docs, docs.where("doc_id % 2 = 1").select("doc_id"), docs.where("doc_id % 2 = 0").select("doc_id"), "doc_id", "text")
    toxic = sum(k % 7 < 3 or k % 1001 == 0 for k in range(0, 60_000, 2))
    trusted = sum(k % 1001 == 0 for k in range(1, 60_000, 2))
    assert toxic_words(known, "text") == {"zork": pytest.approx(math.log(toxic / (trusted + 1)))}


@pytest.mark.parametrize("kind", ["int", "long", "string"])
def test_texts_without_a_label_are_left_out_before_the_join(spark, kind):
    docs = spark.range(100_000).select("id", F.lit("text").alias("text"))
    labels = spark.range(0, 100_000, 5).select(F.col("id").cast(kind))
    found = {r.id for r in likely_among(docs, labels, "id").select("id").collect()}
    assert found >= set(range(0, 100_000, 5)) and len(found) < 20_100


def test_packed_ids_are_those_of_the_tokenizer(corpus, tmp_path):
    texts, docs = corpus
    import os

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    placed = place_pieces(tokenized_pieces(docs, default_tokenizer(), capacity=64), capacity=64).toPandas()
    for key, pieces in placed.sort_values("piece").groupby("doc_id"):
        ids = np.concatenate([np.frombuffer(b, "<u4") for b in pieces.ids])
        assert ids.tolist() == [*tokenizer.encode(texts[key], add_special_tokens=False).ids, 2]
        assert (pieces.start == pieces.length.cumsum() - pieces.length).all() and (pieces.length[1:] == 64).all()
    placed = placed.sort_values(["sequence_id", "offset"])
    ends = (placed.offset + placed.length).groupby(placed.sequence_id)
    assert (ends.shift(fill_value=0) == placed.offset).all() and ends.max().max() <= 64


def test_packing_comes_close_to_the_least_number_of_sequences():
    rng = np.random.default_rng(1)
    counts = np.bincount(rng.integers(1, 1025, 50_000), minlength=1025)
    tokens = int(counts @ np.arange(1025))
    assert plan_packing(counts, 1024).sequences <= 1.02 * tokens / 1024
    assert plan_packing(np.zeros(1025, int), 1024).sequences == 0


def test_language_of_held_out_texts(spark):
    rng = random.Random(4)
    alphabets = {"xx": "abcdefgh", "yy": "hijklmno", "zz": "éèàçabop"}
    text = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(30))
    rows = [(k, text(letters), name) for k in range(60) for name, letters in alphabets.items()]
    docs = spark.createDataFrame([*rows, (1, text(alphabets["xx"]) + " " + text(alphabets["yy"]), None)], "nth long, text string, lang string")
    found = identify_languages(docs.where("nth % 4 = 1"), learn_languages(docs.where("nth % 4 <> 1"))).collect()
    known = [r for r in found if r.lang]
    assert sum(r.lang == r.lang_pred for r in known) == len(known) == 45
    mixed = next(r for r in found if not r.lang)
    assert {x.name for x in mixed.languages} == {"xx", "yy"} and 0.4 < mixed.score < 0.6


def test_personal_data_is_found_and_redacted(spark):
    # numbers and addresses made up for the test
    text = "Write to jo.doe@mail.example.org or +1 (555) 010-9999; card 4111 1111 1111 1111, not 4111 1111 1111 1112; host 10.0.0.7, not 10.0.0.777."
    found = find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [s.kind for s in found.spans] == ["email", "ip", "card", "phone"]
    assert found.redacted == "Write to [EMAIL] or [PHONE]; card [CARD], not 4111 1111 1111 1112; host [IP], not 10.0.0.777."
    assert base_spans("@" * 50_000 + "a" * 50_000) == []


def test_unusual_forms_of_personal_data_are_learned(spark):
    measured = trained_judge()[2]
    assert all(precision >= 0.98 and recall >= 0.7 for precision, recall in measured.values())
    # numbers and addresses made up for the test
    rows = [
        (1, "Please write to jo.doe (at) example (dot) org, or call (555) 010-9999 today.", "Please write to [EMAIL], or call [PHONE] today."),
        (2, "The server 10[.]0[.]0[.]7 is down; jo.doe@example.org knows.", "The server [IP] is down; [EMAIL] knows."),
        (3, "Look at example.org for order 2024-11-05 10.30 of version 2.10.3 @ noon.", None),
        (4, "", None),
        (5, None, None),
        (6, "a" * 100_000 + " (at) example (dot) org", None),
    ]
    found = {r.doc_id: r for r in find_personal_data(spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")).collect()}
    assert [found[k].redacted for k in range(1, 6)] == [wanted or text for _, text, wanted in rows[:5]]
    assert [s.base for s in found[2].spans] == [True, False] and found[5].spans == []


def test_boosted_trees_learn_a_rule():
    rng = np.random.default_rng(3)
    features = rng.integers(0, 20, (2000, 4)).astype(float)
    answers = ((features[:, 0] > 9) ^ (features[:, 2] > 14)).astype(float)
    chance = BoostedTrees().fit(features[:1500], answers[:1500]).chance(features[1500:])
    assert ((chance > 0.5) == answers[1500:]).mean() > 0.97


def test_main_text_leaves_out_shared_and_side_text(spark):
    # pages of one host: a menu, a line the host repeats inside its articles, a footer
    page = "<html><head><title>T</title><script>x='<p>no</p>'</script></head><body><nav><a>Home {0}</a></nav><article><h1>Title {0}</h1><p>Body &amp; <b>soul {0}\n {1}<br>end<p>Read more here.</p></article><footer>me {0}</body>"
    rows = [(k, "http://h.example.org/" + str(k), page.format(k, "z" * k)) for k in range(8)] + [(9, None, "<div class='ad'>buy</div><p>alone")]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Title 3\n\nBody & soul 3 zzz end"
    assert found[9] == "alone"


def test_templates_find_articles_that_nothing_marks(spark):
    # made-up pages in two layouts of one host, without telling elements or names; menus, teasers and last lines differ from page to page
    menu = "<div class='k1'><a href='/a{0}'>Menu {0}</a> <a href='/b'>Contact</a></div>"
    article = "<h1>Title {0}</h1><p>The story of number {0} is long enough to be told.</p><p>It ends {1} here.</p>"
    layouts = [
        f"<body><div class='k0'>{menu}<div class='q7'>{article}</div><div class='k9'>Word {{0}} of the day</div></div></body>",
        f"<body>{menu}<table><tr><td>Seen {{0}} times<td>{article}</table><div>Set in {{0}} minutes</div></body>",
    ]
    rows = [(k, "http://h.example.org/" + str(k), layouts[k % 2].format(k, "z" * k)) for k in range(24)]
    rows += [(k + 100, f"http://h{k}.example.org/", page) for k, _, page in rows[:2]]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for k in range(24):
        assert found[k] == f"Title {k}\n\nThe story of number {k} is long enough to be told.\n\nIt ends {'z' * k} here.".replace("  ", " ")
    # hosts of a single page have no template to tell the article by
    assert "Menu 0" in found[100] and "Seen 1 times" in found[101]


def test_licences_need_their_sentences_in_order(spark):
    mit = "Permission is hereby granted, free of charge, to any person\nobtaining a copy of it. The above copyright notice and this permission notice shall be included in all copies."
    rows = [(1, mit), (2, ". ".join(reversed(mit.split(". ")))), (3, "Text.\nLicensed under the Apache License, Version 2.0."), (4, "Licensed under CC BY-NC 4.0. Under the Foo license."), (5, "No such thing.")]
    found = {r.doc_id: (r.licenses, r.license_sentences) for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[k][0] for k in range(1, 6)] == [["MIT"], [], ["Apache-2.0"], ["CC-BY-NC-4.0"], []]
    assert found[4][1] == ["CC-BY-NC-4.0", "Unknown"]


GNU = "This program is free software{0} you can redistribute it and/or modify\nit under the terms of the GNU {1} as published by\nthe Free Software Foundation{2} version {3} of the License{4}."
LATER = ", or\n(at your option) any later version"
AS_IS = 'THE SOFTWARE IS PROVIDED "AS IS"'
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation.
"""
BSD_NAME = "\n3. Neither the name of Foo, Inc. nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.\n"

#: The wording that each licence gives for notices, and the licences it states.
NOTICES = [
    ("// SPDX-License-Identifier: MIT\nint x;", ["MIT"]),
    ("# SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR BSD-3-Clause", ["GPL-2.0-only WITH Linux-syscall-note", "BSD-3-Clause"]),
    ('Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with the License.', ["Apache-2.0"]),
    (GNU.format(":", "General Public License", ", either", 3, LATER), ["GPL-3-or-later"]),
    (GNU.format(";", "General Public License", "; either", 2, LATER), ["GPL-2-or-later"]),
    (GNU.format(";", "General Public License", ";", 2, ""), ["GPL-2"]),
    (GNU.format(";", "Lesser General Public License", "; either", 2.1, LATER).replace("\n", "\n * "), ["LGPL-2.1-or-later"]),
    ("Licensed under the GNU Lesser General Public License, version 3.", ["LGPL-3"]),
    (GNU.format(":", "Affero General Public License", ", either", 3, LATER), ["AGPL-3-or-later"]),
    ("Licensed under the GNU Affero General Public License, version 3.", ["AGPL-3"]),
    ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/.", ["MPL-2.0"]),
    ('The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License")', ["MPL-1.1"]),
    *(
        (f"This work is licensed under {article} Creative Commons {title} 4.0 International License.", [f"CC-{name}-4.0"])
        for article, title, name in [
            ("a", "Attribution", "BY"),
            ("the", "Attribution-ShareAlike", "BY-SA"),
            ("the", "Attribution-NoDerivatives", "BY-ND"),
            ("the", "Attribution-NonCommercial", "BY-NC"),
            ("the", "Attribution-NonCommercial-ShareAlike", "BY-NC-SA"),
            ("the", "Attribution-NonCommercial-NoDerivatives", "BY-NC-ND"),
        ]
    ),
    ("Released under the MIT License.", ["MIT"]),
    (
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, subject to the following conditions:\n\n'
        f"The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.\n\n{AS_IS}, WITHOUT WARRANTY OF ANY KIND.",
        ["MIT"],
    ),
    (f"Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.\n\n{AS_IS} AND THE AUTHOR DISCLAIMS ALL WARRANTIES", ["ISC"]),
    (BSD, ["BSD-2-Clause"]),
    (BSD + BSD_NAME, ["BSD-3-Clause"]),
    ("Copyright 2020 Foo. All rights reserved.", ["All-Rights-Reserved"]),
    ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
]

#: Short notices and headings, as projects write them.
SHORT_NOTICES = [
    ("Licensed under the Apache License 2.0.", ["Apache-2.0"]),
    ("Code released under Apache 2.0", ["Apache-2.0"]),
    ("licensed under the GPLv3", ["GPL-3"]),
    ("Available under the GPL-2.0 or later.", ["GPL-2-or-later"]),
    ("Distributed under the terms of the GNU LGPL v2.1.", ["LGPL-2.1"]),
    ("Licensed under AGPL-3.0.", ["AGPL-3"]),
    ("BSD 3-Clause License\n\nCopyright (c) 2020, Foo", ["BSD-3-Clause"]),
    ("Licensed under the 2-clause BSD license.", ["BSD-2-Clause"]),
    ("The MIT License (MIT)", ["MIT"]),
    ("MIT License\n\nCopyright (c) 2020 Foo", ["MIT"]),
    ("Released under MIT.", ["MIT"]),
    ("ISC License", ["ISC"]),
    ("The Unlicense", ["Unlicense"]),
    ("Boost Software License - Version 1.0 - August 17th, 2003", ["BSL-1.0"]),
    ("Boost Software License - Version 1.0", ["BSL-1.0"]),
    ("Distributed under the Boost Software License, Version 1.0.", ["BSL-1.0"]),
    ("Eclipse Public License - v 2.0", ["EPL-2.0"]),
    ("This work is published under CC0 1.0 Universal.", ["CC0-1.0"]),
    ("Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/", ["Apache-2.0"]),
    ("GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007", ["GPL-3"]),
    ("Mozilla Public License Version 2.0", ["MPL-2.0"]),
    ("We compare the MIT License with the GPL version 3 below.", []),
    ("He was released under mitigating terms.", []),
]


@pytest.mark.parametrize("notice, licenses", NOTICES + SHORT_NOTICES)
def test_licence_notices_in_their_official_wording(notice, licenses):
    assert licenses_of(license_sentences(notice)) == licenses


def test_every_known_licence_sentence_has_a_notice():
    found = {s for notice, _ in NOTICES + SHORT_NOTICES for s in license_sentences(notice)}
    for name, _ in SENTENCES:
        assert any(re.fullmatch(re.escape(name).replace(r"\{0\}", r"\d.*" if name[:4] != "SPDX" else ".*"), s) for s in found), name


def test_preferences_share_their_prompt(spark):
    # turns made up for the test
    asked, good, bad = ("user", "Hi?"), ("assistant", "Hello."), ("assistant", None)
    rows = [(1, [asked, good], [asked, bad]), (2, [asked, good], [asked, good]), (3, None, [asked])]
    turns = "array<struct<role: string, text: string>>"
    found = {r.n: r for r in format_preferences(spark.createDataFrame(rows, f"n int, chosen {turns}, rejected {turns}")).collect()}
    first = found[1]
    assert first.prompt == "<|user|>\nHi?<|end|>\n" and first.prompt_turns == 1
    trained = [first.chosen[s.start : s.end] for s in first.chosen_mask], [first.rejected[s.start : s.end] for s in first.rejected_mask]
    assert trained == (["Hello.<|end|>\n"], ["<|end|>\n"])
    assert (found[2].chosen, found[2].rejected, found[2].prompt_turns) == ("", "", 2)
    assert (found[3].prompt, found[3].chosen, found[3].rejected_mask) == ("", "", [])
