"""Products to offer to each customer next.

Products are ranked by how many customers have bought them, those who did so within the last
year counting twice, and each customer is offered the first ones that are new to them. With n
products bought before, these are among the first n + k of the ranking, so a customer meets
only that many candidates and never the whole catalogue.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.keys import with_dense_ids
from salesmart.operators.lookups import sized_broadcast
from salesmart.session import checkpoint_dir


def suggest_products(staged: DataFrame, day: datetime.date, k: int = 5) -> DataFrame:
    """``k`` products for every customer with a sale before ``day``, and whether they bought them from then on.

    A customer is a name and country, a null country being one. Sales without a date, customer
    or product are left out. Customers who have bought nearly everything get fewer than ``k``.
    """
    checkpoint_dir(staged.sparkSession)
    start = F.lit(day)
    bought = (
        staged.where(F.col("saleDate").isNotNull() & F.col("customer").isNotNull() & F.col("product").isNotNull())
        .groupBy("customer", "country", "product")
        .agg(F.max(F.when(F.col("saleDate") < start, F.col("saleDate"))).alias("lastBefore"), F.max(F.col("saleDate") >= start).alias("after"))
        .checkpoint()
    )
    earlier = bought.where(F.col("lastBefore").isNotNull())
    recent = F.count_if(F.col("lastBefore") >= F.add_months(start, -12))
    products = earlier.groupBy("product").agg((-F.count(F.lit(1)) - recent).alias("demand"))
    ranking = with_dense_ids(products, ["demand", "product"], "position")
    candidates = (
        earlier.groupBy("customer", "country")
        .agg(F.count(F.lit(1)).alias("known"))
        .select(F.col("customer").alias("customerName"), F.col("country").alias("ofCountry"), F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("known") + k)).alias("position"))
        .join(sized_broadcast(ranking).withColumnRenamed("product", "offered"), "position")
    )
    same = (F.col("customerName") == F.col("customer")) & F.col("ofCountry").eqNullSafe(F.col("country")) & (F.col("offered") == F.col("product"))
    new = candidates.join(bought, same, "left").where(F.col("lastBefore").isNull())
    rank = F.row_number().over(Window.partitionBy("customerName", "ofCountry").orderBy("position"))
    return (
        new.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("customerName", F.col("ofCountry").alias("country"), "rank", F.col("offered").alias("product"), F.coalesce("after", F.lit(False)).alias("bought"))
    )
