"""Spot checks and previews on rows worked out by hand."""

import datetime
import os

from salesmart import jobs
from salesmart.functions import format_thousands
from salesmart.operators import inspect
from salesmart.plans import normalize
from salesmart.schema import NORMALIZED, REPS


def test_first_sales_stand_as_in_the_whole_table(spark, data_dir):
    staged = jobs.stage_txns(spark, os.path.join(data_dir, "odd"))
    whole = normalize.build_sales(staged).df
    for rule in ("true", "saleDate is null", "qty > 500", "false"):
        found = normalize.first_sales(staged, staged.where(rule), 12)
        assert sorted(found.collect()) == whole.where(rule).orderBy("sID").limit(12).collect()


def test_preview_and_description(spark):
    reps = spark.createDataFrame([(3, "C", "x", None, 0.5), (None, "N", "x", "y", None), (1, "A", "x", "y", 1.5)], REPS)
    assert [row["rID"] for row in inspect.preview_table(reps, ["rID"], 2).collect()] == [None, 1]
    listed = inspect.describe(spark, {"reps": reps}, NORMALIZED).collect()
    assert [(row["position"], row["columnName"], row["dataType"], row["keyRole"]) for row in listed] == [
        (1, "rID", "int", "PRIMARY KEY"), (2, "firstName", "string", None), (3, "surName", "string", None),
        (4, "territory", "string", None), (5, "commission", "double", None),
    ]


def test_thousands(spark):
    row = spark.range(1).selectExpr("1234567.5 as a", "-999 as b", "cast(null as int) as c").select(*[format_thousands(c) for c in "abc"]).first()
    assert tuple(row) == ("1,234,568", "-999", None)


def test_sales_in_a_closed_date_range(spark, data_dir):
    found = jobs.sales_in_date_range(spark, os.path.join(data_dir, "sf0.001"), "2022-02-01", "2022-02-28", 5).collect()
    assert len(found) == 5 and all(datetime.date(2022, 2, 1) <= row["saleDate"] <= datetime.date(2022, 2, 28) for row in found)
