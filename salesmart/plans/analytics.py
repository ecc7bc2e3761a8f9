"""Analytical queries over sales matched to reps.

The queries read a *measures* frame: one row per sale or per stored fact, with
``year``, ``quarter``, the rep (``rID``, ``firstName``, ``surName``), ``territory``,
``product`` and the additive measures ``sales``, ``units`` and ``txns``. Matched
sales give it directly (``txns`` = 1 per sale); the star gives it from the facts
joined to their dimensions. Sums are associative, so both give the same answers,
and every query aggregates with partial (map-side) aggregation before its shuffle.

Ranks follow SQL ``RANK``: descending, ties share a rank and leave a gap, null sums
rank last. Rank windows are partitioned by year over already-aggregated rows, so
they hold one row per rep or territory, never one per sale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from salesmart.schema import MONEY_SUM


def sale_measures(matched: DataFrame) -> DataFrame:
    """Measures frame of matched sales: one row per sale."""
    return matched.select(
        F.year("saleDate").alias("year"),
        F.quarter("saleDate").alias("quarter"),
        "saleDate",
        "rID",
        "firstName",
        "surName",
        "territory",
        "product",
        F.col("total").alias("sales"),
        F.col("qty").cast("bigint").alias("units"),
        F.lit(1).cast("bigint").alias("txns"),
    )


def _total_sales() -> Column:
    return F.sum("sales").cast(MONEY_SUM).alias("totalSales")


def _total_units() -> Column:
    return F.sum("units").cast("bigint").alias("totalUnits")


def _total_txns() -> Column:
    return F.sum("txns").cast("bigint").alias("totalTxns")


def _rank_desc(measure: str, partition: list[str]) -> Column:
    return F.rank().over(
        W.partitionBy(*partition).orderBy(F.col(measure).desc_nulls_last())
    )


def rep_year_totals(measures: DataFrame, dated_only: bool = False) -> DataFrame:
    """Revenue, units and sale count per (year, rID) with the rep's name."""
    if dated_only:
        measures = measures.where(F.col("year").isNotNull())
    # Sum per rep and name first, with hash aggregation over every sale; only the
    # small per-name totals are then merged into one row per rID, taking the least
    # (firstName, surName) when a roster repeats an id under different names.
    by_name = measures.groupBy("year", "rID", "firstName", "surName").agg(
        F.sum("sales").alias("sales"), F.sum("units").alias("units"), F.sum("txns").alias("txns")
    )
    totals = by_name.groupBy("year", "rID").agg(
        _total_sales(),
        _total_units(),
        _total_txns(),
        F.min(F.struct("firstName", "surName")).alias("_name"),
    )
    return totals.select(
        F.col("year").cast("int").alias("year"),
        "rID",
        F.col("_name.firstName").alias("firstName"),
        F.col("_name.surName").alias("surName"),
        "totalSales",
        "totalUnits",
        "totalTxns",
    )


def top_reps_per_year(measures: DataFrame, k: int = 5) -> DataFrame:
    """Reps ranked 1..k by revenue within each year, ties kept (a null year too)."""
    totals = rep_year_totals(measures)
    ranked = totals.withColumn("_rank", _rank_desc("totalSales", ["year"]))
    top = ranked.where(F.col("_rank") <= k)
    return top.orderBy(
        F.col("year").asc_nulls_first(), "_rank", F.col("rID").asc_nulls_first()
    ).drop("_rank")


def sales_by_year_region(measures: DataFrame) -> DataFrame:
    """Revenue and units per (year, territory), sorted by both, nulls first."""
    out = measures.groupBy("year", "territory").agg(_total_sales(), _total_units())
    return out.select(
        F.col("year").cast("int").alias("year"), "territory", "totalSales", "totalUnits"
    ).orderBy(F.col("year").asc_nulls_first(), F.col("territory").asc_nulls_first())


def sales_by_year_quarter(measures: DataFrame) -> DataFrame:
    """Revenue and units per (year, quarter), sorted by both, nulls first."""
    out = measures.groupBy("year", "quarter").agg(_total_sales(), _total_units())
    return out.select(
        F.col("year").cast("int").alias("year"),
        F.col("quarter").cast("int").alias("quarter"),
        "totalSales",
        "totalUnits",
    ).orderBy(F.col("year").asc_nulls_first(), F.col("quarter").asc_nulls_first())


def revenue_by_year_region(measures: DataFrame) -> DataFrame:
    """Revenue per (year, territory), without units."""
    return sales_by_year_region(measures).drop("totalUnits")


def quarterly_sales_in_year(measures: DataFrame, year: int = 2022) -> DataFrame:
    """Revenue per quarter of one year, over all regions, sorted by quarter."""
    out = measures.where(F.col("year") == F.lit(year)).groupBy("quarter").agg(_total_sales())
    return out.select(F.col("quarter").cast("int").alias("quarter"), "totalSales").orderBy(
        "quarter"
    )


def region_sales_in_year(
    measures: DataFrame, year: int = 2022, territory: str = "EMEA"
) -> DataFrame:
    """Revenue of one territory in one year; no row when nothing matches."""
    sel = measures.where((F.col("year") == F.lit(year)) & (F.col("territory") == F.lit(territory)))
    out = sel.groupBy("year", "territory").agg(_total_sales())
    return out.select(F.col("year").cast("int").alias("year"), "territory", "totalSales")


def product_quarterly_sales(
    measures: DataFrame, year: int = 2021, product: str = "Vexaprolin"
) -> DataFrame:
    """Revenue per quarter of one product (exact text) in one year."""
    sel = measures.where((F.col("year") == F.lit(year)) & (F.col("product") == F.lit(product)))
    out = sel.groupBy("quarter").agg(_total_sales())
    return out.select(
        F.col("quarter").cast("int").alias("quarter"),
        F.lit(product).alias("productName"),
        "totalSales",
    ).orderBy("quarter")


def best_rep_in_year(measures: DataFrame, year: int = 2022) -> DataFrame:
    """The rep or reps with the most revenue in one year, all ties returned.

    Rank 1 is every rep whose total equals the year's maximum (or, when every
    total is null, every rep), found with an aggregate instead of a global window.
    """
    in_year = measures.where(F.col("year") == F.lit(year))
    totals = rep_year_totals(in_year).select("rID", "firstName", "surName", "totalSales")
    best = totals.agg(F.max("totalSales").alias("_best"))
    return (
        totals.join(F.broadcast(best), totals["totalSales"].eqNullSafe(best["_best"]))
        .select("rID", "firstName", "surName", "totalSales")
        .orderBy("rID")
    )


def rep_ranks_by_measure(measures: DataFrame) -> DataFrame:
    """Each rep's rank within its year on revenue, units and sale count."""
    totals = rep_year_totals(measures, dated_only=True)
    return totals.select(
        "year",
        "rID",
        _rank_desc("totalSales", ["year"]).alias("salesRank"),
        _rank_desc("totalUnits", ["year"]).alias("unitsRank"),
        _rank_desc("totalTxns", ["year"]).alias("txnsRank"),
    )


def consistent_top_reps(measures: DataFrame, k: int = 5) -> DataFrame:
    """Years each rep led on revenue or made the top k, and whether it always did."""
    ranks = rep_ranks_by_measure(measures)
    years = ranks.select(F.countDistinct("year")).scalar()
    per_rep = ranks.groupBy("rID").agg(
        F.count_if(F.col("salesRank") == 1).cast("int").alias("yearsFirst"),
        F.count_if(F.col("salesRank") <= k).cast("int").alias("yearsInTop"),
    )
    return per_rep.select(
        "rID",
        "yearsFirst",
        "yearsInTop",
        (F.col("yearsInTop") == years).alias("inTopEveryYear"),
    )


def _change(current: str, previous: Column, out_type) -> Column:
    return (F.col(current) - previous).cast(out_type)


def _change_pct(change: Column, previous: Column) -> Column:
    return F.when(previous != 0, F.lit(100.0) * change.cast("double") / previous.cast("double"))


def _previous_year(measure: str, partition: str, years: int = 1) -> Column:
    window = W.partitionBy(partition).orderBy("year").rangeBetween(-years, -years)
    return F.max(measure).over(window)


def rep_yearly_growth(measures: DataFrame) -> DataFrame:
    """Each rep's yearly revenue and its change on the previous calendar year."""
    totals = rep_year_totals(measures, dated_only=True).select("year", "rID", "totalSales")
    prev = _previous_year("totalSales", "rID")
    with_prev = totals.withColumn("_prev", prev)
    change = _change("totalSales", F.col("_prev"), MONEY_SUM)
    return with_prev.select(
        "year",
        "rID",
        "totalSales",
        change.alias("change"),
        _change_pct(change, F.col("_prev")).alias("changePct"),
    )


def region_yearly_growth(measures: DataFrame) -> DataFrame:
    """Each territory's yearly revenue, change on the previous year and yearly rank."""
    dated = measures.where(F.col("year").isNotNull())
    totals = dated.groupBy("year", "territory").agg(_total_sales())
    with_prev = totals.withColumn("_prev", _previous_year("totalSales", "territory"))
    change = _change("totalSales", F.col("_prev"), MONEY_SUM)
    return with_prev.select(
        F.col("year").cast("int").alias("year"),
        "territory",
        "totalSales",
        change.alias("change"),
        _change_pct(change, F.col("_prev")).alias("changePct"),
        _rank_desc("totalSales", ["year"]).alias("salesRank"),
    )


def quarter_across_years(by_quarter: DataFrame, years: int = 1) -> DataFrame:
    """Each quarter's revenue and units minus those of the same quarter ``years`` earlier.

    ``by_quarter`` is the output of ``sales_by_year_quarter``.
    """
    dated = by_quarter.where(F.col("year").isNotNull())
    window = W.partitionBy("quarter").orderBy("year").rangeBetween(-years, -years)
    return dated.select(
        "year",
        "quarter",
        (F.col("totalSales") - F.max("totalSales").over(window)).cast(MONEY_SUM).alias("salesChange"),
        (F.col("totalUnits") - F.max("totalUnits").over(window)).cast("bigint").alias("unitsChange"),
    )


def peak_quarters(by_quarter: DataFrame) -> DataFrame:
    """Rank of each quarter within its year on revenue and on units."""
    dated = by_quarter.where(F.col("year").isNotNull())
    return dated.select(
        "year",
        "quarter",
        _rank_desc("totalSales", ["year"]).alias("salesRank"),
        _rank_desc("totalUnits", ["year"]).alias("unitsRank"),
    )


def rep_fact_measures(
    rep_facts: DataFrame, dim_date: DataFrame, dim_rep: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Measures frame of the stored rep facts: one row per (date, rep, product).

    Reading the facts instead of every sale makes each query scan the daily
    aggregates. A roster that repeats an rID under several names gives one name
    per rID (the least), so joining the names never repeats a fact. Territory is
    not part of the rep facts and is null here.
    """
    names = dim_rep.groupBy("rID").agg(F.min(F.struct("firstName", "surName")).alias("_n"))
    names = names.select("rID", "_n.firstName", "_n.surName")
    facts = rep_facts.join(dim_date, "dateID").join(names, "rID").join(dim_product, "pID")
    return facts.select(
        "year",
        "quarter",
        "saleDate",
        "rID",
        "firstName",
        "surName",
        F.lit(None).cast("string").alias("territory"),
        F.col("productName").alias("product"),
        F.col("totalSales").alias("sales"),
        F.col("totalUnits").alias("units"),
        F.col("totalTxns").alias("txns"),
    )


def region_fact_measures(sales_facts: DataFrame, dim_date: DataFrame, dim_region: DataFrame) -> DataFrame:
    """Measures frame of the stored region facts: one row per (date, territory).

    Serves the queries by year, quarter and territory; rep, product and the sale
    count are not part of these facts and are null here.
    """
    facts = sales_facts.join(dim_date, "dateID").join(dim_region, "regionID")
    return facts.select(
        "year",
        "quarter",
        "saleDate",
        F.lit(None).cast("int").alias("rID"),
        F.lit(None).cast("string").alias("firstName"),
        F.lit(None).cast("string").alias("surName"),
        "territory",
        F.lit(None).cast("string").alias("product"),
        F.col("totalSales").alias("sales"),
        F.col("totalUnits").alias("units"),
        F.lit(None).cast("bigint").alias("txns"),
    )


def commission_statement(staged: DataFrame, reps: DataFrame) -> DataFrame:
    """Revenue and commission per rep, calendar quarter and currency.

    The commission is revenue times the rep's rate as recorded; it is null without a readable
    rate. Sales are summed before they meet the roster, where each row of a rep that is listed
    twice counts them once more at its own rate. Currencies are never added together.
    """
    quarterly = staged.groupBy("repID", F.year("saleDate").alias("year"), F.quarter("saleDate").alias("quarter"), "currency").agg(
        F.sum("total").alias("total")
    )
    earned = quarterly.join(reps.select("rID", "commission"), F.col("repID") == F.col("rID"))
    return earned.groupBy("rID", "year", "quarter", "currency").agg(
        F.sum("total").cast(MONEY_SUM).alias("totalSales"),
        F.sum(F.col("total").cast("double") * F.col("commission")).alias("commission"),
    )
