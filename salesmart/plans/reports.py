"""Report datasets: formatted tables and chart series.

Drawing is left to the reporting tool; these jobs produce the rows behind each
table and chart. Chart series are long-format (measure, x, series, value), the
shape plotting libraries take for grouped bars and multi-line charts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import format_thousands


def _series(df: DataFrame, x, series) -> DataFrame:
    wide = df.select(
        x.alias("x"),
        series.alias("series"),
        F.col("totalSales").cast("double").alias("totalSales"),
        F.col("totalUnits").cast("double").alias("totalUnits"),
    )
    long = wide.unpivot(["x", "series"], ["totalSales", "totalUnits"], "measure", "value")
    return long.select("measure", "x", "series", "value")


def region_chart_series(by_region: DataFrame) -> DataFrame:
    """Revenue and units by year (x), one series per territory."""
    return _series(by_region, F.col("year").cast("string"), F.col("territory"))


def quarter_chart_series(by_quarter: DataFrame) -> DataFrame:
    """Revenue and units by quarter (x), one series per year."""
    return _series(by_quarter, F.col("quarter").cast("string"), F.col("year").cast("string"))


def report_table(df: DataFrame, headings: dict[str, str], numeric: list[str]) -> DataFrame:
    """Display rows: numeric columns with thousands separators, columns renamed.

    ``headings`` maps each kept column to its display heading, in display order.
    """
    cols = [
        (format_thousands(c) if c in numeric else F.col(c).cast("string")).alias(h)
        for c, h in headings.items()
    ]
    return df.select(*cols)


TOP_REPS_HEADINGS = {
    "year": "Year",
    "firstName": "First Name",
    "surName": "Surname",
    "totalSales": "Total Sales (USD)",
    "totalUnits": "Total Units",
    "totalTxns": "Total Transactions",
}
REGION_HEADINGS = {
    "year": "Year",
    "territory": "Region",
    "totalSales": "Total Sales (USD)",
    "totalUnits": "Total Units",
}
QUARTER_HEADINGS = {
    "year": "Year",
    "quarter": "Quarter",
    "totalSales": "Total Sales (USD)",
    "totalUnits": "Total Units",
}



def _section(
    name: str, order: int, df: DataFrame, headings: dict[str, str], numeric: list[str], sort: list
) -> DataFrame:
    """Lines of one report section, numbered in display order.

    Each line is a JSON object of heading to displayed text. Sections hold one
    row per year and group, so numbering them is a small sort.
    """
    cols = [
        (format_thousands(c) if c in numeric else F.col(c).cast("string")).alias(h)
        for c, h in headings.items()
    ]
    return df.select(
        F.lit(order).alias("sectionNo"),
        F.lit(name).alias("section"),
        F.row_number().over(Window.orderBy(*sort)).alias("rowNo"),
        F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("row"),
    )


def _chart_section(name: str, order: int, series: DataFrame) -> DataFrame:
    sort = [F.col("measure"), F.col("series").asc_nulls_first(), F.col("x").asc_nulls_first()]
    return series.select(
        F.lit(order).alias("sectionNo"),
        F.lit(name).alias("section"),
        F.row_number().over(Window.orderBy(*sort)).alias("rowNo"),
        F.to_json(F.struct("measure", "x", "series", "value")).alias("row"),
    )


def sales_report(top_reps: DataFrame, by_region: DataFrame, by_quarter: DataFrame) -> DataFrame:
    """The whole sales report: three formatted tables and two chart datasets.

    One row per displayed line: ``sectionNo``, ``section``, ``rowNo`` and ``row``.
    """
    year = F.col("year").asc_nulls_first()
    sections = [
        _section(
            "Top reps per year", 1, top_reps, TOP_REPS_HEADINGS,
            ["totalSales", "totalUnits", "totalTxns"],
            [year, F.desc("totalSales"), F.col("rID").asc_nulls_first()],
        ),
        _section(
            "Sales by year and region", 2, by_region, REGION_HEADINGS,
            ["totalSales", "totalUnits"], [year, F.col("territory").asc_nulls_first()],
        ),
        _section(
            "Sales by year and quarter", 3, by_quarter, QUARTER_HEADINGS,
            ["totalSales", "totalUnits"], [year, F.col("quarter").asc_nulls_first()],
        ),
        _chart_section("Chart: sales by region", 4, region_chart_series(by_region)),
        _chart_section("Chart: sales by quarter", 5, quarter_chart_series(by_quarter)),
    ]
    report = sections[0]
    for section in sections[1:]:
        report = report.unionByName(section)
    return report.orderBy("sectionNo", "rowNo")
