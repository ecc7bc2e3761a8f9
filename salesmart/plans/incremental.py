"""Keeping a stored star up to date when transaction files land, without building it anew.

Late files mix old and new dates, so a file can touch any month. Only the months in which new
files have sales are summed again, from all files, and only their folders are replaced; facts
of other months are neither read nor written. Dimensions gain the values that are missing.

Ids never change: a fact keeps the id of its keys, and new values and facts are numbered on
from the greatest id. So the job can be repeated, also after a stop between two writes.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import quality
from salesmart.operators.keys import Keyed, measured, with_dense_ids
from salesmart.operators.lookups import attach_id
from salesmart.plans import star
from salesmart.plans.loads import read_star, sale_month, with_month
from salesmart.schema import SALE_MONTH, STAR, TableSpec
from salesmart.session import checkpoint_dir, shuffles_for
from salesmart.sources import store
from salesmart.sources.files import TXNS_FILE_PATTERN, matches
from salesmart.sources.rows import stage_txns

FACT_KEYS = {"sales_facts": ["dateID", "regionID"], "rep_facts": ["dateID", "rID", "pID"]}


def new_files(txn_rows: DataFrame, cutoff: datetime.datetime) -> DataFrame:
    """Names of the transaction files whose last row landed after ``cutoff``."""
    landed = txn_rows.where(matches("file_name", TXNS_FILE_PATTERN)).groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))
    return landed.where(F.col("landed_at") > F.lit(cutoff).cast(txn_rows.schema["landed_at"].dataType)).select("file_name")


def _in_months(month: Column, months: list[str | None]) -> Column:
    named = [x for x in months if x is not None]
    return F.when(month.isNull(), F.lit(None in months)).otherwise(month.isin(named) if named else F.lit(False))


def _extended(stored: DataFrame, values: DataFrame, columns: list[str], id_col: str) -> tuple[Keyed, Keyed]:
    """A dimension with the distinct ``values`` that it lacked, and those rows alone."""
    known = stored.select(*[F.col(c).alias(f"known_{c}") for c in columns])
    same = [F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in columns]
    missing = with_dense_ids(values.select(*columns).distinct().join(known, same, "left_anti"), columns, id_col)
    added = missing.df.withColumn(id_col, F.col(id_col) + _last_id(stored, id_col))
    return measured(stored.select(id_col, *columns).unionByName(added), columns), Keyed(added, missing.rows)


def _last_id(stored: DataFrame, id_col: str) -> int:
    return stored.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]


def _with_ids(facts: DataFrame, spec: TableSpec, stored: DataFrame, touched: DataFrame) -> DataFrame:
    """Facts under the ids that ``touched`` has for their keys; others follow the last id of ``stored``."""
    id_col, keys = spec.primary_key[0], FACT_KEYS[spec.name]
    known = touched.select(id_col, *[F.col(k).alias(f"known_{k}") for k in keys])
    joined = facts.join(known, [F.col(k) == F.col(f"known_{k}") for k in keys], "left").select(id_col, *facts.columns).checkpoint()
    added = with_dense_ids(joined.where(F.col(id_col).isNull()).drop(id_col), keys, id_col, measure=False).df
    added = added.withColumn(id_col, F.col(id_col) + _last_id(stored, id_col))
    return joined.where(F.col(id_col).isNotNull()).unionByName(added)


def _checks(arrived: DataFrame, reps: DataFrame, products: DataFrame, facts: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """What the full loads check, for the sales of the new files and the facts built again."""
    return {
        "reps.rID primary key": quality.check_unique(reps, ["rID"]),
        "sales qty and total positive": quality.check_positive(arrived),
        "sales.repID references reps": quality.check_rep_references(arrived, reps),
        "star text limits": quality.check_star_text_limits(products, reps),
        **{
            f"{name} measures positive": quality.check_fact_measures(df, [c for c in df.columns if c.startswith("total")])
            for name, df in facts.items()
        },
    }


def update_star(txn_rows: DataFrame, reps: DataFrame, root: str, cutoff: datetime.datetime) -> DataFrame:
    """Add the files that landed after ``cutoff`` to the star under ``root``; returns its rep facts.

    ``txn_rows`` holds the rows of all files, old and new, and ``reps`` the staged roster. The
    star was written by ``loads.load_star``. A violated check fails the job before any write.

    Returns one row per sale date, rep and product, with ``rebuilt``: whether its month was
    summed again. The star then equals a full load of all files but for generated ids. Only
    the star is written; the normalised tables stay as they are until the next full load.
    """
    spark = txn_rows.sparkSession
    checkpoint_dir(spark)
    with shuffles_for(spark, txn_rows.count()):
        months = _add_files(txn_rows, reps, root, cutoff)
    return updated_rep_facts(spark, root, months)


def _add_files(txn_rows: DataFrame, reps: DataFrame, root: str, cutoff: datetime.datetime) -> list[str | None]:
    """Write what the new files change in the star; returns the months summed again."""
    spark = txn_rows.sparkSession
    names = new_files(txn_rows, cutoff).withColumnRenamed("file_name", "new_file")
    arrived = stage_txns(txn_rows.join(names, F.col("file_name") == F.col("new_file"), "left_semi")).checkpoint()
    matched = arrived.join(reps.select("rID"), F.col("repID") == F.col("rID"), "left_semi")
    # One value per calendar month: they choose the folders that are read and replaced.
    months = [row[0] for row in matched.select(sale_month(F.col("saleDate"))).distinct().collect()]

    locations = {name: store.table_location(root, "star", name) for name in STAR}
    stored = {name: store.read_stored(spark, spec, locations[name], with_folder=True) for name, spec in STAR.items()}
    dates, new_dates = _extended(stored["dimDate"], arrived, ["saleDate"], "dateID")
    products, new_products = _extended(stored["dimProduct"], arrived.withColumnRenamed("product", "productName"), ["productName"], "pID")
    regions, new_regions = _extended(stored["dimRegion"], reps, ["territory"], "regionID")

    facts = {}
    if months:
        touched = stage_txns(txn_rows).where(_in_months(sale_month(F.col("saleDate")), months))
        totals = star.matched_totals(touched, reps).checkpoint()
        built = {
            "sales_facts": star.sales_fact_rows(totals, dates, regions),
            "rep_facts": star.rep_fact_rows(totals, dates, products),
        }
        for name, rows in built.items():
            old = stored[name].where(_in_months(F.col(SALE_MONTH), months))
            facts[name] = with_month(_with_ids(rows, STAR[name], stored[name], old), dates)
    quality.raise_if_any(_checks(arrived, reps, products.df, facts))

    added = {
        "dimDate": (new_dates, new_dates.df.withColumns({"year": F.year("saleDate"), "quarter": F.quarter("saleDate")})),
        "dimProduct": (new_products, new_products.df),
        "dimRegion": (new_regions, new_regions.df),
    }
    for name, (keyed, rows) in added.items():
        if keyed.rows:
            store.append_batch(rows, STAR[name].schema, locations[name])
    gone = stored["dimRep"].join(reps.select(F.col("rID").alias("current")), F.col("rID") == F.col("current"), "left_anti")
    store.refresh_table(star.build_dim_rep(reps).unionByName(gone), STAR["dimRep"], locations["dimRep"])
    for name, rows in facts.items():
        store.replace_folders(rows, STAR[name], locations[name])
    return months


def updated_rep_facts(spark: SparkSession, root: str, months: list[str | None]) -> DataFrame:
    """The stored rep facts on their natural keys; ``rebuilt`` marks those of ``months``."""
    facts = store.read_stored(spark, STAR["rep_facts"], store.table_location(root, "star", "rep_facts"), with_folder=True)
    named = facts.join(read_star(spark, root, "dimDate"), "dateID").join(read_star(spark, root, "dimProduct"), "pID")
    return named.select(
        "saleDate", "rID", "productName", "totalSales", "totalUnits", "totalTxns", _in_months(F.col(SALE_MONTH), months).alias("rebuilt")
    )
