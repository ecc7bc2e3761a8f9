"""The normalised layer: lookups with generated ids, and the sales table.

Every builder takes staged sales (the ``STAGED_TXNS`` schema) so that rows split
from XML upstream and rows parsed here from XML files go through the same code.
Text values are compared exactly: case, white space and accents all matter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.operators.keys import Keyed, distinct_with_ids, with_dense_ids
from salesmart.operators.lookups import attach_id
from salesmart.schema import NORMALIZED

SALES_ORDER = ["sourceID", "txnID", "saleDate", "repID", "cID", "pID", "cuID", "qty", "total"]
_ARRIVAL = "_salesmart_arrival"


def build_customers(staged: DataFrame) -> Keyed:
    """Distinct (customer, country) pairs, cID 1..n by name then country."""
    pairs = staged.select(F.col("customer").alias("customerName"), "country")
    return distinct_with_ids(pairs, ["customerName", "country"], "cID")


def build_products(staged: DataFrame) -> Keyed:
    """Distinct product texts, pID 1..n in byte order, null first."""
    names = staged.select(F.col("product").alias("productName"))
    return distinct_with_ids(names, ["productName"], "pID")


def build_currencies(staged: DataFrame) -> Keyed:
    """Distinct currency texts ('usd' differs from 'USD'), cuID 1..n."""
    return distinct_with_ids(staged.select("currency"), ["currency"], "cuID")


def build_sources(staged: DataFrame) -> Keyed:
    """Distinct source file names that hold at least one staged sale."""
    return distinct_with_ids(staged.select("sourceFile"), ["sourceFile"], "sourceID")


@dataclass(frozen=True)
class Lookups:
    customers: Keyed
    products: Keyed
    currencies: Keyed
    sources: Keyed


def build_lookups(staged: DataFrame) -> Lookups:
    return Lookups(
        customers=build_customers(staged),
        products=build_products(staged),
        currencies=build_currencies(staged),
        sources=build_sources(staged),
    )


def sales_rows(
    staged: DataFrame, lookups: Lookups, customer_pairs: dict[str, str] | None = None, keep: list[str] | None = None
) -> DataFrame:
    """Staged sales with their lookup ids, before ``sID`` is assigned.

    Carries an arrival position, taken before any shuffle, that only spreads runs
    of identical rows over several sort partitions when the ids are assigned; or the
    columns ``keep`` instead.
    """
    pairs = customer_pairs or {"customer": "customerName", "country": "country"}
    rows = staged.withColumn(_ARRIVAL, F.monotonically_increasing_id())
    rows = attach_id(rows, lookups.customers, pairs, "cID")
    rows = attach_id(rows, lookups.products, {"product": "productName"}, "pID")
    rows = attach_id(rows, lookups.currencies, {"currency": "currency"}, "cuID")
    rows = attach_id(rows, lookups.sources, {"sourceFile": "sourceFile"}, "sourceID")
    return rows.select(*NORMALIZED["sales"].columns[1:], *(keep or [_ARRIVAL]))


def _sales(staged: DataFrame, lookups: Lookups, customer_pairs: dict[str, str]) -> Keyed:
    # Ids among identical rows are arbitrary.
    sales = sales_rows(staged, lookups, customer_pairs)
    keyed = with_dense_ids(sales, SALES_ORDER, "sID", tiebreak=[_ARRIVAL], measure=False)
    return Keyed(keyed.df.select(*NORMALIZED["sales"].columns), keyed.rows)


def build_sales(staged: DataFrame, lookups: Lookups | None = None) -> Keyed:
    """Every staged sale with customer, product, currency and file replaced by ids.

    The customer id is that of the sale's (customer, country) pair. sID numbers
    the rows by sourceID, txnID, saleDate, repID, cID, pID, cuID, qty, total.
    """
    lookups = lookups or build_lookups(staged)
    return _sales(staged, lookups, {"customer": "customerName", "country": "country"})


def first_sales(staged: DataFrame, chosen: DataFrame, n: int) -> DataFrame:
    """The ``n`` rows of ``chosen`` (staged sales) that come first in the sales table, as they stand there.

    Ids follow the order of what they stand for, so the rows can be found before any sale is
    numbered, and a row's ``sID`` is the number of sales before it. That takes one count over
    all sales for a few rows, where numbering them all would sort and store them.
    """
    values = ["sourceFile", "txnID", "saleDate", "repID", "customer", "country", "product", "currency", "qty", "total"]
    first = chosen.orderBy(*[F.col(c).asc_nulls_first() for c in values]).select(*staged.columns).limit(n).collect()
    spark = staged.sparkSession
    # Fields of a struct are compared in turn, nulls first.
    key = lambda row: F.struct(*[F.lit(row[c]).cast(staged.schema[c].dataType).alias(c) for c in values])
    before = staged.agg(*[F.count_if(F.struct(*values) < key(row)) for row in first]).first() if first else []
    equal = [first[:i].count(row) for i, row in enumerate(first)]
    rows = [(*row, count + more + 1) for row, count, more in zip(first, before, equal, strict=True)]
    found = spark.createDataFrame(rows, T.StructType([*staged.schema.fields, T.StructField("sID", T.LongType())]))
    return sales_rows(found, build_lookups(staged), keep=["sID"]).select(*NORMALIZED["sales"].columns)


def build_sales_name_join(staged: DataFrame, lookups: Lookups | None = None) -> Keyed:
    """The sales build with customers found by name alone, ignoring country.

    A name held by k customers (k countries) repeats each of its sales k times,
    once per cID; this reproduces the original loader's behaviour.
    """
    lookups = lookups or build_lookups(staged)
    return _sales(staged, lookups, {"customer": "customerName"})
