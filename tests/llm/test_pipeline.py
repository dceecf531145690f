"""The corpus pipeline from documents to packed sequences, on the small tables."""

import corpus_pipeline
from tickline.sources.tables import read_table


def test_every_stage_keeps_the_columns_of_documents(spark, small_tables):
    docs = read_table(spark, small_tables, "documents")
    kept = corpus_pipeline.keep_good(spark, docs, small_tables)
    assert kept.columns == docs.columns
    assert 0.7 * docs.count() < kept.count() < docs.count()
    once = corpus_pipeline.keep_one_of_near_duplicates(spark, docs.unionByName(docs), small_tables)
    assert once.columns == docs.columns
    assert once.select("doc_id").distinct().count() == once.count() <= docs.select("text").distinct().count()


def test_documents_that_share_an_id_or_have_none_are_kept(spark):
    text = lambda name: " ".join(f"{name}{k}" for k in range(60))
    rows = [(None, text("a")), (None, text("b")), (None, text("b")), (7, text("c")), (7, text("d")), (7, text("d")), (8, text("d") + " end"), (None, text("c")), (9, ""), (9, "")]
    once = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    expected = [(None, text("a")), (None, text("b")), (7, text("c")), (7, text("d")), (9, ""), (9, "")]
    assert sorted(map(str, map(tuple, once.collect()))) == sorted(map(str, expected))


def test_pipeline_packs_what_is_left(spark, small_tables):
    packed = corpus_pipeline.run(spark, small_tables).toPandas()
    used = packed.groupby("sequence_id").length.sum()
    assert used.max() <= 1024
    assert used.mean() > 900
