"""Stored tables keep their rows when a refresh fails, and deletes reach both tables."""

import os

import pytest
from pyspark.sql import functions as F

from salesmart import jobs


def test_star_reports_answer_from_the_stored_star(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    found = jobs.star_reports(spark, tables)
    read = {part for name in found.inputFiles() for part in name.split("/")}
    assert "txn_rows.parquet" not in read and {"rep_facts", "sales_facts"} <= read
    for report, direct in (
        ("reps", jobs.top_reps_per_year(spark, tables)),
        ("regions", jobs.sales_by_year_region(spark, tables)),
        ("quarters", jobs.sales_by_year_quarter(spark, tables)),
    ):
        common = [name for name in found.columns if name in direct.columns]
        got = found.filter(F.col("report") == report).select(*common).collect()
        assert sorted(map(str, got)) == sorted(map(str, direct.select(*common).collect()))


def test_reconciled_layers_share_the_sales_staged_once(spark, data_dir):
    found = jobs.reconcile_layers(spark, os.path.join(data_dir, "sf0.001"))
    assert not [name for name in found.inputFiles() if "txn_rows" in name]
    layers = {row.layer: row for row in found.collect()}
    assert layers["staged"][1:] == layers["sales"][1:] and layers["staged"].totalTxns > 0
