"""The star layer: date, region, product and rep dimensions and two fact tables.

Facts hold sales matched to a rep (``repID = rID``; a null or unknown repID drops
the sale, a repeated rID repeats it). Each fact is aggregated on natural values
first and only then given its dimension keys, so the key lookups see one row per
group instead of one per sale. Amounts are summed as recorded, whatever their
currency. Region is the rep's territory, never the customer's country.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.keys import Keyed, distinct_with_ids, with_dense_ids
from salesmart.operators.lookups import attach_id, sized_broadcast
from salesmart.schema import MONEY_SUM, STAR


def matched_sales(staged: DataFrame, reps: DataFrame) -> DataFrame:
    """Staged sales joined to their rep: adds rID, firstName, surName, territory."""
    rep_cols = reps.select("rID", "firstName", "surName", "territory")
    return staged.join(rep_cols, staged["repID"] == rep_cols["rID"], "inner")


def matched_totals(staged: DataFrame, reps: DataFrame, product: str = "product") -> DataFrame:
    """Sales summed per date, rep id and product, joined to their rep: adds rID, firstName, surName, territory.

    ``txns`` counts the sales in each row. They are summed before the join, so that a rep
    with most of all sales brings a few rows per day to it.
    """
    daily = staged.groupBy("saleDate", "repID", product).agg(
        F.sum("total").alias("total"), F.sum("qty").alias("qty"), F.count(F.lit(1)).alias("txns")
    )
    return matched_sales(daily, reps)


def build_dim_date(staged: DataFrame) -> Keyed:
    """Each distinct sale date (the null date included) with year and quarter."""
    keyed = distinct_with_ids(staged.select("saleDate"), ["saleDate"], "dateID")
    df = keyed.df.select(
        "dateID",
        "saleDate",
        F.year("saleDate").alias("year"),
        F.quarter("saleDate").alias("quarter"),
    )
    return Keyed(df.to(STAR["dimDate"].schema), keyed.rows, keyed.value_bytes)


def build_dim_region(reps: DataFrame) -> Keyed:
    """Distinct territories of all reps, with or without sales, compared exactly."""
    return distinct_with_ids(reps.select("territory"), ["territory"], "regionID")


def build_dim_product(products: Keyed) -> Keyed:
    """The products lookup copied with its ids unchanged."""
    return Keyed(products.df.select("pID", "productName"), products.rows, products.value_bytes)


def build_dim_rep(reps: DataFrame) -> DataFrame:
    """Rep ids and names copied unchanged, one row per staged rep row."""
    return reps.select("rID", "firstName", "surName")


def _sums(*extra):
    return [
        F.sum("total").alias("totalSales"),
        F.sum("qty").cast("bigint").alias("totalUnits"),
        *extra,
    ]


def sales_fact_rows(matched: DataFrame, dim_date: Keyed, dim_region: Keyed) -> DataFrame:
    """The region facts with their dimension keys, before ``sfID`` is assigned."""
    groups = matched.groupBy("saleDate", "territory").agg(*_sums())
    groups = attach_id(groups, dim_date, {"saleDate": "saleDate"}, "dateID")
    groups = attach_id(groups, dim_region, {"territory": "territory"}, "regionID")
    return groups.select("dateID", "regionID", "totalSales", "totalUnits")


def build_sales_facts(matched: DataFrame, dim_date: Keyed, dim_region: Keyed) -> Keyed:
    """Revenue and units per sale date and rep territory, keyed to both dimensions."""
    facts = sales_fact_rows(matched, dim_date, dim_region)
    # One row per (dateID, regionID) group, so the order is a unique key.
    keyed = with_dense_ids(facts, ["dateID", "regionID"], "sfID", measure=False)
    return Keyed(keyed.df.to(STAR["sales_facts"].schema), keyed.rows)


def rep_fact_rows(matched: DataFrame, dim_date: Keyed, products: Keyed) -> DataFrame:
    """The rep facts with their dimension keys, before ``rfID`` is assigned."""
    groups = matched.groupBy("saleDate", "rID", "product").agg(
        *_sums(F.sum("txns").alias("totalTxns"))
    )
    groups = attach_id(groups, products, {"product": "productName"}, "pID")
    groups = attach_id(groups, dim_date, {"saleDate": "saleDate"}, "dateID")
    return groups.select("dateID", "rID", "pID", "totalSales", "totalUnits", "totalTxns")


def build_rep_facts(matched: DataFrame, dim_date: Keyed, products: Keyed) -> Keyed:
    """Revenue, units and sale count per sale date, rep and product."""
    facts = rep_fact_rows(matched, dim_date, products)
    # One row per (dateID, rID, pID) group, so the order is a unique key.
    keyed = with_dense_ids(facts, ["dateID", "rID", "pID"], "rfID", measure=False)
    return Keyed(keyed.df.to(STAR["rep_facts"].schema), keyed.rows)


def rep_facts_by_year(rep_facts: DataFrame, dim_date: Keyed) -> DataFrame:
    """Daily rep facts rolled up to one row per (year, rID).

    Sums the stored totals, sale counts included, instead of recounting sales, so
    it reads only the facts. Facts of the null sale date form the null year. The
    date dimension (one row per distinct day) is broadcast behind its size check;
    the aggregation combines map-side, so a rep holding most facts still ships one
    partial row per task.
    """
    years = sized_broadcast(
        Keyed(dim_date.df.select("dateID", "year"), dim_date.rows, dim_date.value_bytes)
    )
    dated = rep_facts.select("dateID", "rID", "totalSales", "totalUnits", "totalTxns").join(
        years, "dateID"
    )
    totals = dated.groupBy("year", "rID").agg(
        F.sum("totalSales").cast(MONEY_SUM).alias("totalSales"),
        F.sum("totalUnits").cast("bigint").alias("totalUnits"),
        F.sum("totalTxns").cast("bigint").alias("totalTxns"),
    )
    return totals.orderBy(F.col("year").asc_nulls_first(), F.col("rID").asc_nulls_first())
