"""Scalar column expressions: parsing of element text and display formatting."""

from salesmart.functions.formatting import count_label, format_thousands
from salesmart.functions.parsing import (
    NUMERAL,
    US_DATE,
    calendar_quarter,
    calendar_year,
    clean_rep_id,
    empty_as_null,
    is_numeral,
    numeral_to_double,
    numeral_to_int,
    numeral_to_money,
    parse_us_date,
)

__all__ = [
    "NUMERAL",
    "US_DATE",
    "calendar_quarter",
    "calendar_year",
    "clean_rep_id",
    "count_label",
    "empty_as_null",
    "format_thousands",
    "is_numeral",
    "numeral_to_double",
    "numeral_to_int",
    "numeral_to_money",
    "parse_us_date",
]
