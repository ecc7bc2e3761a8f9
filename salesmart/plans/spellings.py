"""One spelling for every product, customer, currency and territory.

Texts that differ only in letter case or in white space at their ends are one name. Its
standard is the spelling that most rows use, so that few values change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.keys import measured
from salesmart.operators.lookups import sized_broadcast
from salesmart.schema import NORMALIZED, STAGED_TXNS, TableSpec
from salesmart.session import checkpoint_dir
from salesmart.sources import store

SALE_FIELDS = ("product", "customer", "currency")
REP_FIELDS = ("territory",)
#: Space, tab, line breaks and no-break space.
WHITE_SPACE = " \t\n\r\u00a0"
LAYER = "standard"


def _texts(df: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """One row per field and row of ``df``, so that one scan counts all fields."""
    return df.select(F.inline(F.array(*[F.struct(F.lit(x).alias("field"), F.col(x).alias("spelling")) for x in fields])))


def find_spellings(staged: DataFrame, reps: DataFrame) -> DataFrame:
    """Every text in use with the standard spelling of its name and the number of rows that have it.

    The standard has no white space at its ends. Of equally frequent spellings the first in
    byte order wins.
    """
    texts = _texts(staged, SALE_FIELDS).unionByName(_texts(reps, REP_FIELDS)).where(F.col("spelling").isNotNull())
    trimmed = F.btrim("spelling", F.lit(WHITE_SPACE))
    used = texts.groupBy("field", "spelling").agg(F.count(F.lit(1)).alias("uses"))
    known = used.withColumn("trimmed", trimmed).withColumn("name", F.lower("trimmed"))
    known = known.withColumn("rows", F.sum("uses").over(Window.partitionBy("field", "name", "trimmed")))
    most_used = F.min(F.struct(-F.col("rows"), F.col("trimmed"))).over(Window.partitionBy("field", "name"))
    return known.select("field", "spelling", most_used["trimmed"].alias("standard"), "uses")


def _unified(df: DataFrame, fields: tuple[str, ...], found: DataFrame) -> DataFrame:
    """``df`` with the standard spelling in each of ``fields``; only texts that change are looked up."""
    for field in fields:
        changes = found.where((F.col("field") == field) & (F.col("spelling") != F.col("standard")))
        renamed = changes.select(F.col("spelling").alias("_old"), F.col("standard").alias("_new"))
        side = sized_broadcast(measured(renamed, ["_old", "_new"]))
        df = df.join(side, F.col(field) == F.col("_old"), "left").withColumn(field, F.coalesce("_new", field)).drop("_old", "_new")
    return df


def unify_spellings(staged: DataFrame, reps: DataFrame, root: str) -> DataFrame:
    """Store the staged sales and reps with standard spellings under ``root``; returns the spellings found."""
    checkpoint_dir(staged.sparkSession)
    found = find_spellings(staged, reps).checkpoint()
    sales = TableSpec("staged_sales", STAGED_TXNS)
    store.refresh_tables(
        {sales.name: (_unified(staged, SALE_FIELDS, found), sales), "reps": (_unified(reps, REP_FIELDS, found), NORMALIZED["reps"])},
        root,
        LAYER,
    )
    return found
