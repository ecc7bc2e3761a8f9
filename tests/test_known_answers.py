"""Every question about sales, answered by hand: ties, a year without sales, and missing dates, totals and territories."""

import datetime
from decimal import Decimal as D

import pytest

from salesmart.plans import analytics, star
from salesmart.schema import REPS, STAGED_TXNS

SALES = [
    (1, "2020-02-01", "P", 2, 100), (1, "2020-05-01", "P", 1, 50), (2, "2020-02-10", "P", 5, 150), (3, "2020-11-11", "Q", 10, 40),
    (1, "2022-01-01", "P", 1, 30), (2, "2022-01-01", "P", 1, None),
    (1, "2023-04-01", "Q", 3, 60), (3, "2023-01-01", "P", 3, 60),
    (4, None, "P", 7, 9),
    (9, "2020-01-01", "P", 1, 999), (None, "2020-01-01", "P", 1, 999),
]

ANSWERS = {
    "top rep": (
        lambda x: analytics.top_reps_per_year(x, 1),
        [(None, 4, "Di", "D", 9, 7, 1), (2020, 1, "Al", "A", 150, 3, 2), (2020, 2, "Bo", "B", 150, 5, 1), (2022, 1, "Al", "A", 30, 1, 1), (2023, 1, "Al", "A", 60, 3, 1), (2023, 3, "Cy", "C", 60, 3, 1)],
    ),
    "year and region": (
        analytics.sales_by_year_region,
        [(None, None, 9, 7), (2020, "APAC", 150, 5), (2020, "EMEA", 190, 13), (2022, "APAC", None, 1), (2022, "EMEA", 30, 1), (2023, "EMEA", 120, 6)],
    ),
    "year and quarter": (
        analytics.sales_by_year_quarter,
        [(None, None, 9, 7), (2020, 1, 250, 7), (2020, 2, 50, 1), (2020, 4, 40, 10), (2022, 1, 30, 2), (2023, 1, 60, 3), (2023, 2, 60, 3)],
    ),
    "revenue by region": (
        analytics.revenue_by_year_region,
        [(None, None, 9), (2020, "APAC", 150), (2020, "EMEA", 190), (2022, "APAC", None), (2022, "EMEA", 30), (2023, "EMEA", 120)],
    ),
    "quarters of a year": (lambda x: analytics.quarterly_sales_in_year(x, 2020), [(1, 250), (2, 50), (4, 40)]),
    "region in a year": (lambda x: analytics.region_sales_in_year(x, 2020, "EMEA"), [(2020, "EMEA", 190)]),
    "region in a year without sales": (lambda x: analytics.region_sales_in_year(x, 2021, "EMEA"), []),
    "product by quarter": (lambda x: analytics.product_quarterly_sales(x, 2020, "P"), [(1, "P", 250), (2, "P", 50)]),
    "best reps": (lambda x: analytics.best_rep_in_year(x, 2020), [(1, "Al", "A", 150), (2, "Bo", "B", 150)]),
    "best rep in a year without sales": (lambda x: analytics.best_rep_in_year(x, 2021), []),
    "ranks": (
        lambda x: analytics.rep_ranks_by_measure(x).orderBy("year", "rID"),
        [(2020, 1, 1, 3, 1), (2020, 2, 1, 2, 2), (2020, 3, 3, 1, 2), (2022, 1, 1, 1, 1), (2022, 2, 2, 1, 1), (2023, 1, 1, 1, 1), (2023, 3, 1, 1, 1)],
    ),
    "consistent reps": (lambda x: analytics.consistent_top_reps(x, 2).orderBy("rID"), [(1, 3, 3, True), (2, 1, 2, False), (3, 1, 1, False)]),
    "growth of reps": (
        lambda x: analytics.rep_yearly_growth(x).orderBy("year", "rID"),
        [(2020, 1, 150, None, None), (2020, 2, 150, None, None), (2020, 3, 40, None, None), (2022, 1, 30, None, None), (2022, 2, None, None, None), (2023, 1, 60, 30, 100), (2023, 3, 60, None, None)],
    ),
    "growth of regions": (
        lambda x: analytics.region_yearly_growth(x).orderBy("year", "territory"),
        [(2020, "APAC", 150, None, None, 2), (2020, "EMEA", 190, None, None, 1), (2022, "APAC", None, None, None, 2), (2022, "EMEA", 30, None, None, 1), (2023, "EMEA", 120, 90, 300, 1)],
    ),
    "quarters against two years before": (
        lambda x: analytics.quarter_across_years(analytics.sales_by_year_quarter(x), 2).orderBy("year", "quarter"),
        [(2020, 1, None, None), (2020, 2, None, None), (2020, 4, None, None), (2022, 1, -220, -5), (2023, 1, None, None), (2023, 2, None, None)],
    ),
    "peak quarters": (
        lambda x: analytics.peak_quarters(analytics.sales_by_year_quarter(x)).orderBy("year", "quarter"),
        [(2020, 1, 1, 2), (2020, 2, 2, 3), (2020, 4, 3, 1), (2022, 1, 1, 1), (2023, 1, 1, 1), (2023, 2, 1, 1)],
    ),
}


@pytest.fixture(scope="module")
def measures(spark):
    day = lambda text: text and datetime.date.fromisoformat(text)
    money = lambda x: None if x is None else D(x)
    staged = [(1, rep, "Acme", "USA", product, qty, money(total), "USD", day(date), "f") for rep, date, product, qty, total in SALES]
    reps = [(1, "Al", "A", "EMEA", 0.1), (2, "Bo", "B", "APAC", 0.1), (3, "Cy", "C", "EMEA", 0.1), (4, "Di", "D", None, 0.1), (5, "Ed", "E", "EMEA", 0.1)]
    return analytics.sale_measures(star.matched_sales(spark.createDataFrame(staged, STAGED_TXNS), spark.createDataFrame(reps, REPS)))


@pytest.mark.parametrize("question", ANSWERS)
def test_answers_worked_out_by_hand(measures, question):
    ask, expected = ANSWERS[question]
    assert list(map(tuple, ask(measures).collect())) == expected
