"""Reading the raw input tables of the warehouse from a folder of Parquet tables.

The folder holds ``roster_rows`` and ``txn_rows`` (the main feed, already split
into one row per element) and ``roster_files`` and ``txn_files`` (the second
feed's raw documents), each as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def roster_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "roster_rows")


def txn_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "txn_rows")


def roster_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "roster_files")


def txn_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "txn_files")
