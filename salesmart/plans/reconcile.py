"""Reconciliation of revenue, units and sale counts across the layers.

Staged sales, the sales table and both fact tables must agree: the sales table
holds every staged sale, and the facts hold every sale matched to a rep. The
``unmatched`` layer shows what the facts drop (null or unknown repID).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.plans import normalize, star
from salesmart.schema import MONEY_SUM
from salesmart.session import checkpoint_dir, shuffles_for


def _layer(name: str, df: DataFrame, sales: str, units: str, txns) -> DataFrame:
    return df.agg(
        F.sum(sales).cast(MONEY_SUM).alias("totalSales"),
        F.sum(units).cast("bigint").alias("totalUnits"),
        txns.cast("bigint").alias("totalTxns"),
    ).select(F.lit(name).alias("layer"), "totalSales", "totalUnits", "totalTxns")


def layer_totals(
    staged: DataFrame,
    sales: DataFrame,
    unmatched: DataFrame,
    sales_facts: DataFrame,
    rep_facts: DataFrame,
) -> DataFrame:
    """One row per layer with its revenue, units and sale count."""
    layers = [
        _layer("staged", staged, "total", "qty", F.count(F.lit(1))),
        _layer("sales", sales, "total", "qty", F.count(F.lit(1))),
        _layer("unmatched", unmatched, "total", "qty", F.count(F.lit(1))),
        _layer("sales_facts", sales_facts, "totalSales", "totalUnits", F.lit(None)),
        _layer("rep_facts", rep_facts, "totalSales", "totalUnits", F.sum("totalTxns")),
    ]
    return reduce(DataFrame.unionByName, layers)


def reconcile_layers(staged: DataFrame, reps: DataFrame) -> DataFrame:
    """Build every layer from staged sales and reps and total each one.

    The totals are those of the built tables, so a row lost anywhere on the way,
    numbering included, shows up as a difference. Staged sales and their daily totals feed
    several layers, so both are computed once and stored in the checkpoint folder.
    """
    spark = staged.sparkSession
    checkpoint_dir(spark)
    with shuffles_for(spark, 0):  # the rows stay dealt out as they are read here
        staged = staged.checkpoint(eager=True)
    with shuffles_for(spark, staged.count()):
        lookups = normalize.build_lookups(staged)
        sales = normalize.build_sales(staged, lookups).df
        matched = star.matched_totals(staged, reps).checkpoint(eager=True)
        dim_date = star.build_dim_date(staged)
        sales_facts = star.build_sales_facts(matched, dim_date, star.build_dim_region(reps)).df
        rep_facts = star.build_rep_facts(matched, dim_date, lookups.products).df
    rep_ids = reps.select(F.col("rID").alias("_rid")).distinct()
    unmatched = staged.join(rep_ids, staged["repID"] == rep_ids["_rid"], "left_anti")
    return layer_totals(staged, sales, unmatched, sales_facts, rep_facts)
