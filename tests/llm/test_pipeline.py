import os

import corpus_pipeline


def test_stages_keep_the_columns_of_documents_and_end_in_a_mix(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = start = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == start.columns
    mixed = corpus_pipeline.run(spark, folder)
    assert {"shard", "block", "source", "text"} <= set(mixed.columns)
    assert 0 < mixed.select("doc_id").distinct().count() < start.count()
