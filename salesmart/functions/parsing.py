"""Column expressions that turn raw element text into typed values.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen. Invalid input gives null rather than an error: the ``try_`` forms are
used throughout because ANSI mode is on by default.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A numeral: optional sign, digits with an optional fraction (or a bare fraction),
# an optional exponent, surrounding white space allowed.
NUMERAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Month/day/year with one- or two-digit month and day and a four-digit year,
# surrounding white space allowed; the group is the date without it.
US_DATE = r"^\s*([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})\s*$"

# Digits that surely fit an int: by far the most frequent numerals.
_SHORT_INT = r"^[0-9]{1,9}\z"

# Wide enough to hold any numeral that can still truncate into the int range.
_WIDE_DECIMAL = "decimal(38,18)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_numeral(c: Column | str) -> Column:
    return _col(c).rlike(NUMERAL)


def numeral_to_int(c: Column | str) -> Column:
    """Numeral text to int, truncated toward zero; null if invalid or out of range.

    '3.9' gives 3, '-3.9' gives -3, '2e3' gives 2000. The value goes through a wide
    decimal, not a double, so no rounding happens before the truncation; plain
    digits need neither.
    """
    c = _col(c)
    return F.when(c.rlike(_SHORT_INT), c.try_cast("int")).when(is_numeral(c), c.try_cast(_WIDE_DECIMAL).try_cast("int"))


def numeral_to_money(c: Column | str) -> Column:
    """Numeral text to a two-place decimal; thousands separators make it null."""
    c = _col(c)
    return F.when(is_numeral(c), c.try_cast("decimal(18,2)"))


def numeral_to_double(c: Column | str) -> Column:
    """Numeral text to double; '12%', 'n/a' or '0,1' give null."""
    c = _col(c)
    return F.when(is_numeral(c), c.try_cast("double"))


def clean_rep_id(c: Column | str) -> Column:
    """Rep id text to int: every lower-case 'r' removed, then read as a numeral.

    'r332' and '332' give 332, 'r123.0' gives 123; 'R123', 'abc' and 'r-' give null.
    """
    return numeral_to_int(F.replace(_col(c), F.lit("r"), F.lit("")))


def parse_us_date(c: Column | str) -> Column:
    """Month/day/four-digit-year text to a date; null unless it is a real date.

    '4/6/2022' and '04/06/2022' parse; '2/30/2021', '4/6/22' and '2022-04-06' do not.
    """
    # A text that does not match extracts as '', which does not parse either.
    return F.try_to_date(F.regexp_extract(_col(c), US_DATE, 1), "M/d/yyyy")


def calendar_quarter(c: Column | str) -> Column:
    return F.quarter(_col(c))


def calendar_year(c: Column | str) -> Column:
    return F.year(_col(c))


def empty_as_null(c: Column | str) -> Column:
    """Text of an empty element is null."""
    c = _col(c)
    return F.when(c != "", c)
