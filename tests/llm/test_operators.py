"""Every corpus operator on rows that tend to break one: nulls, empty and long texts, repeats, clashing names."""

import pytest

from tickline.llm.decontaminate import build_index, find_passages
from tickline.llm.languages import identify_languages, learn_languages
from tickline.llm.licenses import find_licenses
from tickline.llm.near_duplicates import near_duplicate_groups
from tickline.llm.packing import place_pieces, tokenized_pieces
from tickline.llm.page_text import main_text
from tickline.llm.personal_data import find_personal_data
from tickline.llm.quality import rate_quality
from tickline.llm.queries import default_tokenizer
from tickline.llm.repeats import remove_repeats

LONG = " ".join(f"word{k % 977}x{k % 13}" for k in range(60_000))
TEXTS = [None, "", " \n\t ", "a", "one two three", "one two three", "éè 你好 \U0001f600", "x" * 300_000, LONG, LONG, "1234 .. !!"]

#: Names that operators add or use themselves.
CLASHING = "n_words, n_removed, score, kept, spans, piece, length, part, component, row, `set`, languages, licenses, host, template, offset, _row, _spared"

OPERATORS = {
    "quality": lambda docs: rate_quality(docs, docs.where("doc_id = 4").select("doc_id")),
    "near duplicates": near_duplicate_groups,
    "repeats": remove_repeats,
    "passages": lambda docs: find_passages(build_index(docs), docs.selectExpr("doc_id as item_id", "text").where("doc_id < 6 or doc_id is null")),
    "personal data": find_personal_data,
    "languages": lambda docs: identify_languages(docs, learn_languages(docs)),
    "licences": find_licenses,
    "pages": lambda docs: main_text(docs, url="lang", page="text"),
    "packing": lambda docs: place_pieces(tokenized_pieces(docs, default_tokenizer())).where("piece = 0"),
}


@pytest.fixture(scope="module")
def odd_documents(spark):
    rows = [(k if k != 3 else None, t, "en" if k % 2 else None) for k, t in enumerate(TEXTS)]
    rows.append(rows[4])
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return docs.selectExpr("*", *(f"'mine' as {name.strip()}" for name in CLASHING.split(",")))


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_each_give_a_row(odd_documents, name):
    assert len(OPERATORS[name](odd_documents).collect()) == odd_documents.count()


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_gives_an_empty_result(odd_documents, name):
    assert OPERATORS[name](odd_documents.where("false")).collect() == []
