"""Staging of rows already split out of the XML documents.

The main feed arrives as one row per ``<rep>`` element (``roster_rows``) and one row
per ``<txn>`` element (``txn_rows``), every value still the element's text. These
functions select the right files and cast the text into the staged schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import (
    clean_rep_id,
    numeral_to_double,
    numeral_to_int,
    numeral_to_money,
    parse_us_date,
)
from salesmart.schema import REPS, STAGED_TXNS
from salesmart.sources.files import (
    REPS_FILE_PATTERN,
    TXNS_FILE_PATTERN,
    first_matching_name,
    matches,
)


def stage_txns(txn_rows: DataFrame) -> DataFrame:
    """Typed staged sales: one row per transaction-file row, repeats kept.

    Text columns are copied verbatim (never trimmed or case-folded); numbers and
    dates that do not parse become null. ``sourceFile`` is the file's base name.
    """
    return cast_txns(txn_rows.where(matches("file_name", TXNS_FILE_PATTERN)))


def cast_txns(txn_rows: DataFrame) -> DataFrame:
    """Cast transaction element text (the ``txn_rows`` columns) to staged sales."""
    staged = txn_rows.select(
        numeral_to_int("txn_id").alias("txnID"),
        clean_rep_id("rep_id").alias("repID"),
        F.col("customer"),
        F.col("country"),
        F.col("product"),
        numeral_to_int("qty").alias("qty"),
        numeral_to_money("total").alias("total"),
        F.col("currency"),
        parse_us_date("sale_date").alias("saleDate"),
        F.col("file_name").alias("sourceFile"),
    )
    return staged.to(STAGED_TXNS)


def roster_to_reps(rows: DataFrame) -> DataFrame:
    """Cast roster rows (rid, first_name, sur_name, territory, commission) to reps."""
    reps = rows.select(
        clean_rep_id("rid").alias("rID"),
        F.col("first_name").alias("firstName"),
        F.col("sur_name").alias("surName"),
        F.col("territory"),
        numeral_to_double("commission").alias("commission"),
    )
    return reps.to(REPS)


def build_reps(roster_rows: DataFrame) -> DataFrame:
    """Reps of the first roster file: one row per element, nothing deduplicated.

    Fails when no file name matches the roster pattern. The chosen name becomes a
    literal filter, so it reaches the Parquet scan.
    """
    first = first_matching_name(roster_rows, "file_name", REPS_FILE_PATTERN)
    return roster_to_reps(roster_rows.where(F.col("file_name") == F.lit(first)))


def all_roster_reps(roster_rows: DataFrame) -> DataFrame:
    """Reps of every roster file, with their file name (for checks across files)."""
    kept = roster_rows.where(matches("file_name", REPS_FILE_PATTERN))
    return kept.select(
        clean_rep_id("rid").alias("rID"),
        F.col("first_name").alias("firstName"),
        F.col("sur_name").alias("surName"),
        F.col("territory"),
        numeral_to_double("commission").alias("commission"),
        F.col("file_name"),
    )
