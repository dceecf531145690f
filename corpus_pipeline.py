"""From raw documents to packed training sequences, one stage after the other.

Each stage takes the documents its predecessor kept and returns those it keeps
itself, with the columns of ``documents``; the last returns packed pieces.
Results are written as Parquet to the session's shared folder between stages,
so a lost executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.decontaminate import build_index, find_passages
from tickline.llm.near_duplicates import near_duplicate_groups
from tickline.llm.packing import place_pieces, tokenized_pieces
from tickline.llm.personal_data import find_personal_data
from tickline.llm.quality import rate_quality
from tickline.llm.queries import default_tokenizer, toxic_documents, trusted_documents
from tickline.session import run_folder
from tickline.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality filter and are not toxic."""
    rated = rate_quality(docs, trusted_documents(spark, sf_dir), toxic=toxic_documents(spark, sf_dir))
    return rated.where("kept").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id; null ids come last."""
    # an id may be missing or stand for several texts, so the text is part of the key
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.unhex(F.md5("text")).alias("digest"))
    known = docs.withColumn("_row", row)
    groups = near_duplicate_groups(known, key="_row").where("kept")
    kept = groups.select(F.col("key").alias("_row"), (F.col("n_shingles") == 0).alias("_wordless")).distinct()
    # rows that repeat id and text are copies, unless they have no words to compare
    copy = F.when(F.col("_wordless"), F.monotonically_increasing_id())
    return known.join(kept, "_row").withColumn("_copy", copy).dropDuplicates(["_row", "_copy"]).select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    known = docs.withColumn("_text", F.md5("text"))
    found = find_passages(build_index(known, key="_text"), read_table(spark, sf_dir, "benchmark"))
    return known.join(found.where("n_hit > 0").select(F.col("key").alias("_text")).distinct(), "_text", "left_anti").drop("_text")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    found = find_personal_data(docs).withColumn("text", F.col("redacted"))
    return found.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 1024 tokens."""
    return place_pieces(tokenized_pieces(docs.select("doc_id", "text"), default_tokenizer()))


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = run_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
