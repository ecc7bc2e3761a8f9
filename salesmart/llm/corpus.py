"""One function per question about a corpus, ``(spark, folder) -> DataFrame``.

The folder holds ``documents``, ``benchmark`` and ``labels`` as ``<name>.parquet``. Each
function applies one operator to the whole table and reports per document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import license_scan, mixing, near_duplicates, phrase_dedup, quality_model, quality_rules, window_dedup
from salesmart.llm.leak_scan import with_leak_report
from salesmart.llm.packing import pack_documents
from salesmart.llm.secret_scan import corpus_samples, secret_report
from salesmart.llm.workers import prepare
from salesmart.sources.tables import read_table


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, folder, "documents")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind the verdict."""
    judged = quality_rules.judge_quality(_documents(spark, folder).select("doc_id", "text", "lang", "source"))
    return judged.select("doc_id", "quality.*")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and notices in each document."""
    return license_scan.license_labels(_documents(spark, folder))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without byte strings that the corpus has more than once."""
    removed = phrase_dedup.remove_repeated_strings(_documents(spark, folder))
    return removed.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix of all sources by weight takes."""
    return mixing.mixed_shares(_documents(spark, folder))


def repeated_word_windows(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without word sequences that the corpus has more than once."""
    removed = window_dedup.remove_repeated_windows(_documents(spark, folder))
    return removed.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that occur in each document, and how many of its words they cover."""
    docs = with_leak_report(_documents(spark, folder).select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    covered = F.aggregate("report.spans", F.lit(0).cast("long"), lambda n, x: n + x["last"] - x["first"] + 1)
    return (
        docs.select(
            "doc_id",
            "report.n_words",
            covered.alias("n_hit"),
            F.size("report.items").cast("long").alias("n_items"),
            F.sha2(F.array_join("report.items", ","), 256).alias("items_sha256"),
            (F.size("report.spans") > 0).alias("contaminated"),
        )
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A learned quality score per document; a third of the documents is never learned from."""
    docs = _documents(spark, folder)
    held_out = lambda key: F.crc32(key.cast("string").cast("binary")) % 3 == 1
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    labelled = quality_model.labelled_texts(docs, labels.filter(~held_out(F.col("doc_id"))))
    score = quality_model.quality_score(docs, F.col("text"), quality_model.train(labelled))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and other random strings in each document."""
    docs = _documents(spark, folder)
    return secret_report(docs, corpus_samples(docs))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return near_duplicates.near_duplicates(_documents(spark, folder), shingle_words=3, percent=85)


def packed_pieces(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2,048 tokens.

    ``tokenizer_dir`` holds the vocabulary; the default is the folder that the environment
    variable TOKENIZER_DIR names.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        packed = pack_documents(_documents(spark, folder), file.read())
    return packed.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
