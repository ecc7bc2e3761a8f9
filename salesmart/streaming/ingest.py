"""Continuous ingestion of second-feed transaction documents as they land.

The folder is a Structured Streaming file source: only names matching the
transaction pattern are listed, files are taken oldest first (modification time,
i.e. landing order) and each file is read whole, so a document is parsed exactly
once. Every ``<txn>`` becomes a staged sale through the same parsing and casts as
the batch scan. The sink is a Parquet folder with a checkpoint: the source records
which files each micro-batch took and the file sink commits each batch once, so a
stop and restart neither loses nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.schema import STAGED_TXNS
from salesmart.sources.documents import txn_elements
from salesmart.sources.files import ANY_AGE, TXNS_FILE_GLOB, TXNS_FILE_PATTERN, batch_limit, decoded_name, matches
from salesmart.sources.rows import cast_txns


def arriving_txn_documents(spark: SparkSession, inbox: str, files_per_batch: int | None = None) -> DataFrame:
    """Streaming DataFrame of matching documents (file_name, body, landed_at)."""
    docs = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("pathGlobFilter", TXNS_FILE_GLOB)
        .options(**batch_limit(files_per_batch))
        .option("latestFirst", "false")
        .option("maxFileAge", ANY_AGE)
        .load(inbox)
    )
    named = docs.select(
        decoded_name(F.col("_metadata.file_name")).alias("file_name"),
        F.col("value").alias("body"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )
    return named.where(matches("file_name", TXNS_FILE_PATTERN))


def staged_stream(spark: SparkSession, inbox: str, files_per_batch: int | None = None) -> DataFrame:
    """Staged sales of the arriving documents, one row per ``<txn>`` element."""
    return cast_txns(txn_elements(arriving_txn_documents(spark, inbox, files_per_batch)))


def start_txn_ingest(
    spark: SparkSession,
    inbox: str,
    table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start appending staged sales of arriving documents to the table at ``table``.

    ``checkpoint`` must be on storage shared by the cluster. With
    ``available_now`` the query takes every file present, in landing order, and then
    stops; otherwise it keeps running and polls the folder. A batch holds
    ``files_per_batch`` files or, without that number, up to ``BATCH_BYTES`` of them.
    """
    writer = (
        staged_stream(spark, inbox, files_per_batch)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(table)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The staged-sales table written by the ingest, under its declared schema."""
    return spark.read.schema(STAGED_TXNS).parquet(table)
