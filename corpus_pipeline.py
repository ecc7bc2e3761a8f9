"""Cleans a corpus for training and mixes its sources, one stage after the other.

``run`` applies the stages to the ``documents`` table of a folder. Each stage reads what the
one before has written, so a lost executor or a restarted stage never repeats the earlier ones.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from salesmart.llm import leak_scan, mixing, near_duplicates, quality_rules, secret_scan
from salesmart.llm.workers import prepare
from salesmart.session import checkpoint_dir
from salesmart.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    prepare(spark)
    return quality_rules.drop_bad_texts(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    prepare(spark)
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without ten words in a row from the ``benchmark`` table."""
    prepare(spark)
    return leak_scan.drop_leaked(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with passwords and keys in their texts replaced by a mark."""
    prepare(spark)
    return secret_scan.redact_secrets(docs, secret_scan.corpus_samples(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shards of fixed-length blocks, with each source near its target share."""
    prepare(spark)
    return mixing.mix_sources(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", redact_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; stages are kept under the checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
