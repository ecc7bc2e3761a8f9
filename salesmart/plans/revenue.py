"""How revenue comes about: what changed it from year to year, and how late it is known."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import numeral_to_money, parse_us_date
from salesmart.schema import MONEY_SUM
from salesmart.sources.files import TXNS_FILE_PATTERN, matches


def explain_revenue_change(staged: DataFrame) -> DataFrame:
    """Each product's change in revenue on the year before, split into volume, mix and price effects.

    ``volumeEffect`` is what the change in units is worth at last year's average price of all
    products, ``mixEffect`` what it is worth beyond that at the product's own old price, and
    ``priceEffect`` the change of its price on the units now sold. They add up to ``change``.

    Only sales with a date, a total and units above zero count. A product that was not sold in
    one of the two years has the same price in both. Years without sales in the year before
    are left out.
    """
    year = F.year("saleDate")
    sold = (
        staged.where(F.col("saleDate").isNotNull() & F.col("total").isNotNull() & (F.col("qty") > 0))
        .groupBy(year.alias("soldIn"), "product")
        .agg(F.sum("total").cast(MONEY_SUM).alias("total"), F.sum("qty").alias("units"))
    )
    # Each sum counts twice: in its own year, and as the past of the next one.
    now = F.struct(F.col("soldIn").alias("year"), F.col("total").alias("total"), F.col("units").alias("units"), F.lit(None).cast(MONEY_SUM).alias("oldTotal"), F.lit(None).cast("bigint").alias("oldUnits"))
    past = F.struct((F.col("soldIn") + 1).alias("year"), F.lit(None).cast(MONEY_SUM).alias("total"), F.lit(None).cast("bigint").alias("units"), F.col("total").alias("oldTotal"), F.col("units").alias("oldUnits"))
    measures = ("total", "units", "oldTotal", "oldUnits")
    both = sold.select("product", F.inline(F.array(now, past))).groupBy("year", "product").agg(*[F.sum(x).alias(x) for x in measures])
    years = (
        both.groupBy(F.col("year").alias("ofYear"))
        .agg(F.sum("units").alias("allUnits"), (F.sum("oldTotal").cast("double") / F.sum("oldUnits")).alias("averagePrice"))
        .where(F.col("allUnits").isNotNull() & F.col("averagePrice").isNotNull())
    )
    price, old_price = F.col("total").cast("double") / F.col("units"), F.col("oldTotal").cast("double") / F.col("oldUnits")
    priced = both.join(years, F.col("year") == F.col("ofYear")).select(
        "year",
        "product",
        (F.coalesce("total", F.lit(0)) - F.coalesce("oldTotal", F.lit(0))).cast(MONEY_SUM).alias("change"),
        F.coalesce("units", F.lit(0)).alias("units"),
        (F.coalesce("units", F.lit(0)) - F.coalesce("oldUnits", F.lit(0))).alias("moreUnits"),
        F.coalesce(price, old_price).alias("price"),
        F.coalesce(old_price, price).alias("oldPrice"),
        "averagePrice",
    )
    return priced.select(
        "year",
        "product",
        "change",
        (F.col("moreUnits") * F.col("averagePrice")).alias("volumeEffect"),
        (F.col("moreUnits") * (F.col("oldPrice") - F.col("averagePrice"))).alias("mixEffect"),
        ((F.col("price") - F.col("oldPrice")) * F.col("units")).alias("priceEffect"),
    )


def revenue_completeness(txn_rows: DataFrame) -> DataFrame:
    """How much of each sale month's revenue was known after the files of each later month.

    ``monthsLater`` counts from the month of the sale to the month in which its file landed.
    ``completeness`` is the known share of all revenue of the month so far, null if that is 0.
    Sales without a date are left out; amounts add up whatever their currency.
    """
    months = lambda date: F.year(date) * 12 + F.month(date)
    dated = txn_rows.where(matches("file_name", TXNS_FILE_PATTERN)).select(
        parse_us_date("sale_date").alias("saleDate"), numeral_to_money("total").alias("total"), "landed_at"
    )
    landed = (
        dated.where(F.col("saleDate").isNotNull())
        .groupBy(F.trunc("saleDate", "month").alias("saleMonth"), (months("landed_at") - months("saleDate")).alias("monthsLater"))
        .agg(F.count(F.lit(1)).alias("newTxns"), F.coalesce(F.sum("total"), F.lit(0)).cast(MONEY_SUM).alias("newSales"))
    )
    month = Window.partitionBy("saleMonth")
    so_far = month.orderBy("monthsLater").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known, everything = F.sum("newSales").over(so_far), F.sum("newSales").over(month)
    return landed.select(
        "saleMonth",
        "monthsLater",
        "newTxns",
        "newSales",
        known.cast(MONEY_SUM).alias("knownSales"),
        (known.cast("double") / F.nullif(everything.cast("double"), F.lit(0.0))).alias("completeness"),
    )
