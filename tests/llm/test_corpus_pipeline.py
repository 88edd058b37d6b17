import os

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, sf001, tmp_path):
    # Odd rows in every stage: nulls, repeated rows, and columns named like results.
    rows = [(1, "one two three four five six", "en", "a", 1), (1, "one two three four five six", "en", "a", 1), (2, None, None, None, None), (3, "", "en", "", 0), (None, "null id", "en", "b", 7), (4, "x " * 100_000, "en", "c", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string, content int")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        for given in (docs, docs.limit(0)):
            got = stage(spark, given, sf001)
            assert got.columns == docs.columns
            assert got.count() <= given.count()
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf001).count() >= 6


def test_pipeline_packs_what_the_stages_keep(spark, sf001):
    packed = corpus_pipeline.run(spark, sf001)
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    assert 0.5 * docs.count() < len(ids) < docs.count()
    assert packed.groupBy("sequence_id").sum("length").filter("`sum(length)` > 4096").count() == 0
