"""Token ids and decoded texts against the tokenizers library."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tickline.llm.word_bpe import decode_ids, encode_texts, read_word_bpe

#: Letters, marks and names that tokenizers tend to trip over.
PIECES = [*"abcXYZ'sS tTÉéΣσİ̧́\n\t09٣½😀你好_", "<|endoftext|>", "<|startoftext|>", "'ll", "'RE", "՘", "Ɤ", "\x85", "\x1c", " ", "the", "Ing", "ﬁ"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_and_texts_are_those_of_the_library(spark, path):
    rng = random.Random(3)
    texts = ["".join(rng.choices(PIECES, k=rng.choice([0, 1, 3, 10, 40, 200]))) for _ in range(3000)]
    texts += [None, "", "x" * 20_000, "thein" * 300, "é" * 999, " \n "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenizer, library = read_word_bpe(path), Tokenizer.from_file(path)
    for row in decode_ids(encode_texts(docs, tokenizer), tokenizer).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_rows_and_other_columns_stay(spark, path):
    rows = [(1, "a", "mine"), (1, "a", "mine"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = encode_texts(docs, read_word_bpe(path))
    assert encoded.columns == ["doc_id", "text", "ids"]
    assert sorted(r.ids for r in encoded.collect()) == [b"", b"@\x01\x00\x00", b"@\x01\x00\x00"]
    assert encode_texts(docs.where("false"), read_word_bpe(path)).collect() == []


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError):
        read_word_bpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
