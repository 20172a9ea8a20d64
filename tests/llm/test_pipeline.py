"""The document pipeline on odd rows, and on the stored tables."""

import corpus_pipeline


def test_every_stage_keeps_the_columns_of_odd_documents(spark, odd_dir):
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet").selectExpr("*", "1 AS score", "2 AS _text", "3 AS items")
    twice = documents.unionAll(documents.limit(20))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, twice, odd_dir)
        assert kept.columns == documents.columns
        assert 0 < kept.count() <= twice.count()
        assert stage(spark, documents.limit(0), odd_dir).count() == 0


def test_pipeline_keeps_one_of_each_and_decodes(spark, sf_dir):
    found = corpus_pipeline.run(spark, sf_dir)
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").withColumnRenamed("text", "raw")
    joined = found.join(documents, "doc_id")
    assert found.count() == found.select("doc_id").distinct().count() == joined.where("text = raw").count() > 500
    assert found.select("text").distinct().count() == found.count()


def test_different_texts_that_share_an_id_all_stay(spark, odd_dir):
    texts = [f"{w} one two three four five six seven eight {w} nine" for w in ("red", "green", "blue")]
    rows = [(1, texts[0], "x"), (1, texts[1], "x"), (2, texts[2], "x"), (3, texts[0], "x"), (2, texts[2], "x"), (None, texts[0], "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, row_key string")
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.one_of_each(spark, docs, odd_dir).collect()]
    assert sorted(kept, key=repr) == sorted([(1, texts[0]), (1, texts[1]), (2, texts[2]), (None, texts[0])], key=repr)
