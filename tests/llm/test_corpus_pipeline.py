"""The pipeline from documents to packed sequences on the smallest tables."""

import corpus_pipeline


def test_every_stage_returns_documents_and_the_last_packs_them(spark, small_dir):
    sizes = []
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_dir).cache()
        sizes.append(docs.count())
        if name != "packing":
            assert docs.columns == columns
    assert sizes[0] >= sizes[1] >= sizes[2] >= sizes[3] > 0
    assert docs.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 4096").count() == 0
