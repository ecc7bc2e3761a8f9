"""Column expressions for display: thousands separators and printable labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_thousands(c: Column | str, decimals: int = 0) -> Column:
    """Number to text with thousands separators, rounded to ``decimals`` places."""
    c = F.col(c) if isinstance(c, str) else c
    return F.format_number(c, decimals)


def count_label(name: Column | str, count: Column | str) -> Column:
    """'Count of <name>: <count>' with the count in plain digits."""
    name = F.col(name) if isinstance(name, str) else name
    count = F.col(count) if isinstance(count, str) else count
    return F.concat(F.lit("Count of "), name, F.lit(": "), count.cast("string"))
