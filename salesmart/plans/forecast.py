"""Forecasts of the units a product will sell in each quarter of a year.

A product's history is its units in every quarter since the first sale of the whole table,
zeros included. Single large orders distort averages, so there are several simple models: the
mean or the median quarter, each with or without the season that all products share. The one
whose forecasts for the last years were closest to what was sold is used for all products.
Only sales before the year are looked at, both for the forecast and for the choice.

Sales are summed per product and quarter first; after that a product is one row with an array
that is as long as the calendar, and every model is an expression on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.session import checkpoint_dir

#: Years whose forecasts are compared with what was sold, as far as the history goes.
BACKTEST_YEARS = 3


def _mean(units: Column) -> Column:
    return F.aggregate(units, F.lit(0.0), lambda total, x: total + x) / F.size(units)


def _median(units: Column) -> Column:
    ordered, size = F.array_sort(units), F.size(units)
    return (F.get(ordered, F.expr("0") + F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2


LEVELS = {"mean": _mean, "median": _median}


def seasons(totals: list[float], first_quarter: int) -> list[float]:
    """The share of each calendar quarter in the units of an average one.

    ``totals`` are the units of all products per quarter, the first being that of
    ``first_quarter`` (0 to 3). A calendar quarter without history counts as average.
    """
    average = sum(totals) / len(totals) if totals else 0
    own = [[x for i, x in enumerate(totals) if (first_quarter + i) % 4 == quarter] for quarter in range(4)]
    return [sum(x) / len(x) / average if x and average else 1.0 for x in own]


def _forecast(history: Column, model: tuple[str, bool], season: list[float], quarter: int) -> Column:
    level, seasonal = model
    return LEVELS[level](history) * F.lit(season[quarter] if seasonal else 1.0)


def forecast_units(staged: DataFrame, year: int) -> DataFrame:
    """Forecast and actual units of every product sold before ``year``, for its four quarters.

    Products compare exactly, null being one. ``actualUnits`` is 0 for a quarter without
    sales and null for one that begins after the last sale of the table.
    """
    checkpoint_dir(staged.sparkSession)
    quarter_of = F.year("saleDate") * 4 + F.quarter("saleDate") - 1
    sold = (
        staged.where(F.col("saleDate").isNotNull())
        .groupBy("product", quarter_of.alias("at"))
        .agg(F.coalesce(F.sum("qty"), F.lit(0)).alias("units"))
        .checkpoint()
    )
    start = year * 4
    # One row per calendar quarter.
    totals = {row[0]: row[1] for row in sold.groupBy("at").agg(F.sum("units")).collect()}
    first, last = min(totals, default=start), max(totals, default=start)
    by_quarter = F.map_from_entries(F.collect_list(F.struct("at", "units")))
    products = sold.groupBy("product").agg(F.min("at").alias("since"), by_quarter.alias("units")).where(F.col("since") < start)

    def units(begin: int, end: int) -> Column:
        quarters = F.array(*[F.lit(at) for at in range(begin, end)]).cast("array<int>")
        return F.transform(quarters, lambda at: F.coalesce(F.try_element_at("units", at), F.lit(0)).cast("double"))

    def season(end: int) -> list[float]:
        return seasons([float(totals.get(at, 0)) for at in range(first, end)], first % 4)

    models = [(level, seasonal) for level in LEVELS for seasonal in (False, True)]
    tested = [begin for begin in range(start - 4 * BACKTEST_YEARS, start, 4) if begin > first]
    errors = [
        sum(
            F.coalesce(F.sum(F.when(F.col("since") < begin, F.abs(_forecast(units(first, begin), model, season(begin), q) - F.get(units(begin, begin + 4), F.lit(q))))), F.lit(0.0))
            for begin in tested
            for q in range(4)
        )
        for model in models
    ]
    measured = products.agg(*errors).first() if tested else [0.0] * len(models)
    best = models[min(range(len(models)), key=lambda i: measured[i])]

    found = F.array(
        *[
            F.struct(
                F.lit(q + 1).alias("quarter"),
                _forecast(units(first, start), best, season(start), q).alias("forecastUnits"),
                (F.coalesce(F.try_element_at("units", F.lit(start + q)), F.lit(0)) if start + q <= last else F.lit(None)).cast("bigint").alias("actualUnits"),
            )
            for q in range(4)
        ]
    )
    return products.select("product", F.inline(found))
