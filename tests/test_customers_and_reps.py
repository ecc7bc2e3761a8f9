"""Cohorts, shared customers, commissions, file audits, quarantine and forecasts on rows worked out by hand."""

import datetime
from collections import Counter
from decimal import Decimal as D

import pytest
from salesmart.plans.analytics import commission_statement
from salesmart.plans.customers import customer_retention, shared_customers
from salesmart.plans.forecast import forecast_units
from salesmart.plans.quarantine import load_with_quarantine
from salesmart.schema import REPS, STAGED_TXNS
from salesmart.sources import rows

DEFAULTS = {"txnID": 1, "repID": 1, "customer": "Acme", "country": "USA", "product": "P", "qty": 1, "total": D("10"), "currency": "USD", "saleDate": None, "sourceFile": "f"}


def staged(spark, *sales):
    return spark.createDataFrame([tuple((DEFAULTS | sale).values()) for sale in sales], STAGED_TXNS)


def day(text):
    return datetime.date.fromisoformat(text)


def bag(df):
    return Counter(map(tuple, df.collect()))


def test_customers_who_come_back(spark):
    sales = staged(
        spark,
        {"saleDate": day("2022-01-31")},
        {"saleDate": day("2022-03-01"), "total": None},
        {"saleDate": day("2023-01-01"), "total": D("5")},
        {"saleDate": day("2022-02-01"), "country": None, "total": D("1.50")},
        {"saleDate": day("2022-04-01"), "customer": None, "total": None},
        {"saleDate": None, "customer": "undated"},
    )
    assert bag(customer_retention(sales)) == Counter(
        [
            (day("2022-01-01"), 0, 2, 1.0, D("11.50")),
            (day("2022-01-01"), 4, 1, 0.5, D("5.00")),
            (day("2022-04-01"), 0, 1, 1.0, None),
        ]
    )


def test_customers_of_both_feeds(spark):
    main = staged(spark, {"repID": 1}, {"repID": 1}, {"repID": 2}, {"repID": None}, {"country": None, "total": None}, {"customer": None}, {"customer": "acme"})
    second = staged(spark, {"repID": 9, "total": D("3")}, {"country": None, "repID": None}, {"customer": None}, {"country": "Chile"})
    assert bag(shared_customers(main, second)) == Counter([("Acme", "USA", D("40.00"), D("3.00"), 2, 1), ("Acme", None, None, D("10.00"), 1, 0)])


def test_commissions_per_currency_and_roster_row(spark):
    reps = spark.createDataFrame([(1, "A", "B", "x", 0.1), (2, "C", "D", "x", None), (3, "E", "F", "x", 0.5), (3, "E", "F", "x", 1.5)], REPS)
    when = day("2022-05-05")
    sales = staged(
        spark,
        {"saleDate": when}, {"saleDate": when}, {"saleDate": when, "currency": "usd"}, {"saleDate": None, "currency": None},
        {"repID": 2}, {"repID": 3}, {"repID": 3, "total": None, "currency": "EUR"}, {"repID": None}, {"repID": 8},
    )
    assert bag(commission_statement(sales, reps)) == Counter(
        [
            (1, 2022, 2, "USD", D("20.00"), 2.0),
            (1, 2022, 2, "usd", D("10.00"), 1.0),
            (1, None, None, None, D("10.00"), 1.0),
            (2, None, None, "USD", D("10.00"), None),
            (3, None, None, "USD", D("20.00"), 20.0),
            (3, None, None, "EUR", None, None),
        ]
    )


def sold(product, units, year=2021):
    """One sale in the middle of each quarter from the start of ``year`` on."""
    dates = [datetime.date(year + i // 4, i % 4 * 3 + 2, 15) for i in range(len(units))]
    return [{"product": product, "qty": n, "saleDate": date} for n, date in zip(units, dates, strict=True) if n is not None]


def test_forecasts_follow_a_season_and_never_see_the_year(spark):
    season = [10, 20, 30, 40]
    history = sold("steady", season * 3) + sold("large", [10 * x for x in season] * 3) + sold("gone", [8, 8, 8, 8])
    forecasts = {}
    for later in (season[:3], [900, None, 5]):
        year = sold("steady", later, 2024) + sold("new", [1], 2024)
        found = forecast_units(staged(spark, *history, *year, {"saleDate": None}), 2024).collect()
        assert len(found) == 12 and {row["product"] for row in found} == {"steady", "large", "gone"}
        actual = {(row["product"], row["quarter"]): row["actualUnits"] for row in found}
        assert [actual["steady", q] for q in (1, 2, 3, 4)] == [*[x or 0 for x in later], None]
        assert actual["gone", 1] == 0
        forecasts[later[0]] = {(row["product"], row["quarter"]): row["forecastUnits"] for row in found}
    assert forecasts[10] == forecasts[900]
    for q, units in enumerate(season, 1):
        assert forecasts[10]["steady", q] == pytest.approx(units, rel=0.05)
        assert forecasts[10]["large", q] == pytest.approx(10 * units, rel=0.05)


def test_forecasts_are_as_good_as_simple_ones(spark, data_dir):
    sales = rows.stage_txns(spark.read.parquet(f"{data_dir}/sf0.01/txn_rows.parquet"))
    found = forecast_units(sales, 2024).collect()
    at = lambda date: date.year * 4 + (date.month - 1) // 3
    units = Counter()
    for row in sales.where("saleDate is not null").select("product", "saleDate", "qty").collect():
        units[row["product"], at(row["saleDate"])] += row["qty"] or 0
    first, start = min(q for _, q in units), 2024 * 4
    year_before = sum(abs(units[row["product"], start + row["quarter"] - 5] - row["actualUnits"]) for row in found)
    average = sum(abs(sum(units[row["product"], q] for q in range(first, start)) / (start - first) - row["actualUnits"]) for row in found)
    assert sum(abs(row["forecastUnits"] - row["actualUnits"]) for row in found) <= 1.05 * min(year_before, average)
    assert all(row["actualUnits"] == units[row["product"], start + row["quarter"] - 1] for row in found)
