"""Loading good sales while bad ones are set aside, with what is wrong with each.

The full load refuses everything when one row breaks a rule. Here every row of the feed goes
to one of two tables: staged sales, or the quarantine, where a row keeps the text it came with
so that it can be repaired and sent again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import clean_rep_id, numeral_to_int, numeral_to_money, parse_us_date
from salesmart.operators.keys import measured
from salesmart.operators.lookups import sized_broadcast
from salesmart.schema import STAGED_TXNS, TableSpec
from salesmart.sources import store
from salesmart.sources.files import TXNS_FILE_PATTERN, matches
from salesmart.sources.rows import cast_txns

BAD_FIELDS = "badFields"
_REP = "_salesmart_rep"


def _lost(text: str, value: Column) -> Column:
    """The element has a text, but it says nothing."""
    return F.col(text).isNotNull() & value.isNull()


def _not_positive(value: Column) -> Column:
    return F.coalesce(value <= 0, F.lit(False))


def mark_bad_fields(txn_rows: DataFrame, reps: DataFrame) -> DataFrame:
    """Rows of transaction files with ``badFields``: the names of their bad fields, comma-joined.

    A field is bad if its text cannot be read, if a quantity or total is not above zero, or if
    the rep is on no roster. A field that was empty from the start is not.
    """
    known = measured(reps.where(F.col("rID").isNotNull()).select(F.col("rID").alias(_REP)).distinct(), [_REP])
    rows = txn_rows.where(matches("file_name", TXNS_FILE_PATTERN))
    joined = rows.join(sized_broadcast(known), clean_rep_id("rep_id") == F.col(_REP), "left")
    qty, total = numeral_to_int("qty"), numeral_to_money("total")
    bad = {
        "txn_id": _lost("txn_id", numeral_to_int("txn_id")),
        "rep_id": _lost("rep_id", F.col(_REP)),
        "sale_date": _lost("sale_date", parse_us_date("sale_date")),
        "qty": _lost("qty", qty) | _not_positive(qty),
        "total": _lost("total", total) | _not_positive(total),
    }
    return joined.withColumn(BAD_FIELDS, F.concat_ws(",", *[F.when(rule, F.lit(name)) for name, rule in bad.items()])).drop(_REP)


def load_with_quarantine(txn_rows: DataFrame, reps: DataFrame, root: str) -> DataFrame:
    """Replace the staged sales and the quarantine under ``root``; returns the quarantine as stored.

    Both tables together have every row of the transaction files, repeats included.
    """
    marked = mark_bad_fields(txn_rows, reps)
    staged = TableSpec("staged_sales", STAGED_TXNS)
    aside = TableSpec("quarantine", marked.schema)
    store.refresh_table(cast_txns(marked.where(F.col(BAD_FIELDS) == "")), staged, store.table_location(root, "staging", staged.name))
    return store.refresh_table(marked.where(F.col(BAD_FIELDS) != ""), aside, store.table_location(root, "staging", aside.name))
