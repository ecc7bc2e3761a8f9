"""Who buys, and whether they come back: customer cohorts, and customers of both sales forces.

A customer is a name and country, compared exactly; a null is a value. Sales are summed per
customer before anything else is asked, so one customer with most of all sales is no burden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.schema import MONEY_SUM


def customer_retention(staged: DataFrame) -> DataFrame:
    """For customers who first bought in the same quarter, how many buy in each later one, and for how much.

    ``retention`` is their share of the cohort. Sales without a date are left out; amounts add
    up whatever their currency.
    """
    quarter = F.trunc("saleDate", "quarter").alias("quarterStart")
    bought = staged.where(F.col("saleDate").isNotNull()).groupBy("customer", "country", quarter).agg(F.sum("total").alias("total"))
    # A customer has one row per quarter here.
    cohorts = bought.withColumn("cohortStart", F.min("quarterStart").over(Window.partitionBy("customer", "country")))
    later = F.round(F.months_between("quarterStart", "cohortStart") / 3).cast("int")
    kept = cohorts.groupBy("cohortStart", later.alias("quartersLater")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("total").cast(MONEY_SUM).alias("totalSales")
    )
    size = F.max(F.when(F.col("quartersLater") == 0, F.col("customers"))).over(Window.partitionBy("cohortStart"))
    return kept.select("cohortStart", "quartersLater", "customers", (F.col("customers") / size).alias("retention"), "totalSales")


def _served(staged: DataFrame, feed: str) -> DataFrame:
    """Revenue and number of reps per customer with a name."""
    by_rep = staged.where(F.col("customer").isNotNull()).groupBy("customer", "country", "repID").agg(F.sum("total").alias("total"))
    return by_rep.groupBy("customer", "country").agg(
        F.sum("total").cast(MONEY_SUM).alias(f"{feed}Sales"), F.count("repID").alias(f"{feed}Reps")
    )


def shared_customers(main: DataFrame, second: DataFrame) -> DataFrame:
    """Customers with staged sales in both feeds, with the revenue and number of reps of each."""
    ours = _served(main, "main")
    theirs = _served(second, "second").withColumnsRenamed({"customer": "theirName", "country": "theirCountry"})
    same = (F.col("customer") == F.col("theirName")) & F.col("country").eqNullSafe(F.col("theirCountry"))
    return ours.join(theirs, same).select(
        F.col("customer").alias("customerName"), "country", "mainSales", "secondSales", "mainReps", "secondReps"
    )
