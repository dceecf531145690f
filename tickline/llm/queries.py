"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.decontaminate import build_index, find_passages
from tickline.llm.languages import identify_languages, learn_languages
from tickline.llm.licenses import find_licenses
from tickline.llm.near_duplicates import near_duplicate_groups
from tickline.llm.packing import place_pieces, tokenized_pieces
from tickline.llm.page_text import main_text
from tickline.llm.personal_data import KINDS, find_personal_data
from tickline.llm.quality import rate_quality
from tickline.llm.repeats import remove_repeats
from tickline.llm.tokens import read_tokenizer
from tickline.llm.word_bpe import decode_ids, encode_texts, read_word_bpe
from tickline.sources.tables import read_table


def trusted_documents(spark: SparkSession, root: str) -> DataFrame:
    """Keys of the documents labelled as good and not toxic."""
    return read_table(spark, root, "labels").where((F.col("quality") == 1) & (F.col("toxic") == 0)).select("doc_id")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Keys of the documents labelled as toxic."""
    return read_table(spark, root, "labels").where(F.col("toxic") == 1).select("doc_id")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return rate_quality(documents, trusted_documents(spark, root), toxic=toxic_documents(spark, root)).drop("text")


def default_tokenizer() -> str:
    """The byte-level BPE in the folder that ``TOKENIZER_DIR`` names."""
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens, with a checksum of its ids."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    pieces = tokenized_pieces(documents, default_tokenizer())
    return place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """Words removed from every document as repeated passages, with a digest of the words kept."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return remove_repeats(documents).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and of which items."""
    index = build_index(read_table(spark, root, "documents").select("doc_id", "text"))
    found = find_passages(index, read_table(spark, root, "benchmark"))
    return found.select(
        F.col("key").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document: three-word shingles, 85 per cent in common."""
    groups = near_duplicate_groups(read_table(spark, root, "documents"), shingle=3, percent=85)
    return groups.select(F.col("key").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "kept")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Spans of personal data in every document, and how many the strict patterns find of each kind."""
    found = find_personal_data(read_table(spark, root, "documents").select("doc_id", "text"))
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    base = F.filter("spans", lambda s: s["base"])
    number = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(number(kind).alias(f"n_{kind}") for kind in KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The main language of every document, learned from three quarters of the labelled ones."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    documents = read_table(spark, root, "documents").withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    model = learn_languages(documents.where(~F.col("held_out")))
    return identify_languages(documents.select("doc_id", "held_out", "text"), model).drop("text", "languages")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page and its length."""
    texts = main_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licences that every document states, and its licence sentences."""
    return find_licenses(read_table(spark, root, "documents").select("doc_id", "text")).drop("text")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids under a tokenizer that marks word ends, and of the text they decode to."""
    tokenizer = read_word_bpe(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded = encode_texts(read_table(spark, root, "documents").select("doc_id", "text"), tokenizer)
    decoded = decode_ids(encoded.drop("text"), tokenizer)
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return decoded.select("doc_id", n_tokens, F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
