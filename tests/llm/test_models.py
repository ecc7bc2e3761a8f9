"""Learned parts: held-out accuracy of the quality classifier, random strings against identifiers."""

import os

import pytest
from pyspark.sql import functions as F

from salesmart.llm import corpus, secret_scan


def test_quality_scores_hold_on_texts_not_learned_from(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter("quality is not null")
    scored = corpus.quality_scores(spark, folder).filter("held_out").join(labels, "doc_id")
    right, total = scored.agg(F.count_if(F.col("predicted") == F.col("quality")), F.count(F.lit(1))).first()
    assert total > 500 and right / total > 0.9


def test_random_strings_are_told_from_identifiers(spark):
    # Made-up strings, none of which opens anything.
    texts = [
        ("the key is q7Zp0XvR4mKt9LwYb2Ns8HdJ5cGf3VaE here", True),
        ("call internationalization_of_the_application today", False),
        ("see configuration_manager_for_the_whole_department", False),
        (None, False),
    ]
    words = ["configuration_manager", "internationalization", "application_department", "organisation_of_the_whole", "information"] * 20
    samples = [(word, False) for word in words] + [(None, True), ("x", None)]
    samples = spark.createDataFrame(samples, "sample string, random boolean").union(
        spark.range(200).select(F.base64(F.unhex(F.sha2(F.col("id").cast("string"), 256))), F.lit(True))
    )
    docs = spark.createDataFrame([(i, text, "kept") for i, (text, _) in enumerate(texts)], "doc_id long, text string, spans string")
    found = {r["doc_id"]: r["spans"] for r in secret_scan.secret_report(docs, samples).collect()}
    assert [("random" in found[i]) for i in range(len(texts))] == [wanted for _, wanted in texts]
    cleaned = {r["doc_id"]: r["text"] for r in secret_scan.redact_secrets(docs, samples).collect()}
    assert cleaned[0] == "the key is [secret] here" and cleaned[1] == texts[1][0] and cleaned[3] is None


@pytest.mark.parametrize("documents, times", [(100, 1), (100, 100), (5000, 1)])
def test_verdicts_on_names_and_keys_hold_for_corpora_of_any_size(spark, data_dir, documents, times):
    clean = [
        "com/docs/reference/configuration/options",
        "research/and/development",
        "images/2015/04/summer-holiday-12",
        "my-favourite-chocolate-cake-recipe-2",
        "wiki/History_of_the_Roman_Empire",
        "version-10-4-2-release-candidate-1",
    ]
    # Made-up keys, none of which opens anything.
    keys = ["q7Zp0XvR4mKt9LwYb2Ns8HdJ5cGf3VaE", "Tb5xWq81LzKfPn3RvJ7uYd0MhXc6GsQe", "ZK4QX7WJ9PVB2NRT6HMD8FYC3GLS5AUE"]
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.1", "documents.parquet")).orderBy("doc_id").limit(documents)
    samples = secret_scan.corpus_samples(docs)
    repeated = samples.withColumn("sample", F.explode(F.array_repeat("sample", times)))
    texts = spark.createDataFrame([(i, f"see {text} here") for i, text in enumerate(clean + keys)], "doc_id long, text string")
    found = {row["doc_id"]: row["spans"] for row in secret_scan.secret_report(texts, repeated).collect()}
    assert [found[i] != "" for i in range(len(found))] == [False] * len(clean) + [True] * len(keys)
