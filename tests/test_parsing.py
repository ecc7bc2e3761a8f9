"""Element text to typed values: odd inputs give null, valid ones parse exactly."""

import datetime
from decimal import Decimal

import pytest

from salesmart.functions import clean_rep_id, numeral_to_double, numeral_to_int, numeral_to_money, parse_us_date


def _one(spark, expr, value):
    df = spark.createDataFrame([(value,)], "v string")
    return df.select(expr("v").alias("out")).first()["out"]


@pytest.mark.parametrize(
    "text, want",
    [("17", 17), ("146.5", 146), ("-3.9", -3), ("2e3", 2000), (" 12 ", 12), ("abc", None),
     ("-", None), ("", None), (None, None), ("1,014", None), ("99999999999", None)],
)
def test_numeral_to_int(spark, text, want):
    assert _one(spark, numeral_to_int, text) == want


@pytest.mark.parametrize(
    "text, want",
    [("60.49", Decimal("60.49")), ("300", Decimal("300.00")), ("1,014.59", None),
     ("87.83 ", Decimal("87.83")), ("n/a", None)],
)
def test_numeral_to_money(spark, text, want):
    assert _one(spark, numeral_to_money, text) == want


@pytest.mark.parametrize(
    "text, want",
    [("r30597", 30597), ("332", 332), ("r123.0", 123), ("R123", None), ("r123a", None),
     ("rep-123", None), ("", None), ("abc", None), ("TBD", None), ("#332", None), ("r-", None)],
)
def test_clean_rep_id(spark, text, want):
    assert _one(spark, clean_rep_id, text) == want


@pytest.mark.parametrize(
    "text, want",
    [("4/6/2022", datetime.date(2022, 4, 6)), ("04/06/2022", datetime.date(2022, 4, 6)),
     (" 4/6/2022 ", datetime.date(2022, 4, 6)), ("2/30/2021", None), ("13/1/2020", None),
     ("4/6/22", None), ("2022-04-06", None), (None, None)],
)
def test_parse_us_date(spark, text, want):
    assert _one(spark, parse_us_date, text) == want


@pytest.mark.parametrize("text, want", [("0.05", 0.05), ("1.5", 1.5), ("12%", None), ("0,1", None), ("n/a", None)])
def test_numeral_to_double(spark, text, want):
    assert _one(spark, numeral_to_double, text) == want
