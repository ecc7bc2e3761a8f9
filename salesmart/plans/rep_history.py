"""The history of reps' names, territories and commissions across rosters.

A new roster replaces the old one in the reps table, so last year's sales would move with a rep
to a new territory. Here each change starts a new version of the rep, and a sale belongs to the
version that was valid on its date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.schema import MONEY_SUM, TableSpec
from salesmart.sources import store
from salesmart.sources.documents import rep_elements, roster_documents
from salesmart.sources.rows import all_roster_reps


def rep_versions(roster_files: DataFrame) -> DataFrame:
    """Versions of each rep, from the day a roster first gave these data to the day before the next.

    A roster says nothing about reps it does not name, nor about one to whom it gives two
    different sets of data. Of several rosters on one day the last to land counts.
    """
    docs = roster_documents(roster_files)
    named = all_roster_reps(rep_elements(docs)).where(F.col("rID").isNotNull())
    data = F.struct("firstName", "surName", "territory", "commission")
    clear = named.groupBy("file_name", "rID").agg(F.min(data).alias("data"), F.max(data).alias("other")).where("data <=> other")
    dated = (
        clear.join(docs.select("file_name", "landed_at"), "file_name")
        .groupBy("rID", F.col("landed_at").cast("date").alias("validFrom"))
        .agg(F.max_by("data", F.struct("landed_at", "file_name")).alias("data"))
    )
    by_date = Window.partitionBy("rID").orderBy("validFrom")
    changed = dated.withColumn("before", F.lag("data").over(by_date)).where("not data <=> before")
    return changed.select(
        "rID", "validFrom", F.date_sub(F.lead("validFrom").over(by_date), 1).alias("validTo"), "data.*", F.col("before").isNull().alias("isFirst")
    )


def credit_versions(versions: DataFrame, sales: DataFrame) -> DataFrame:
    """Revenue and number of sales of each version; sales before a rep's first version belong to that one."""
    daily = (
        sales.where(F.col("repID").isNotNull() & F.col("saleDate").isNotNull())
        .groupBy("repID", "saleDate")
        .agg(F.sum("total").alias("total"), F.count(F.lit(1)).alias("txns"))
    )
    begun = F.col("isFirst") | (F.col("saleDate") >= F.col("validFrom"))
    lasting = F.col("validTo").isNull() | (F.col("saleDate") <= F.col("validTo"))
    columns = [x for x in versions.columns if x != "isFirst"]
    return (
        versions.join(daily, (F.col("rID") == F.col("repID")) & begun & lasting, "left")
        .groupBy(*columns)
        .agg(F.sum("total").cast(MONEY_SUM).alias("totalSales"), F.coalesce(F.sum("txns"), F.lit(0)).alias("totalTxns"))
    )


def load_rep_history(roster_files: DataFrame, sales: DataFrame, root: str) -> DataFrame:
    """Replace the rep history under ``root``; returns it as stored."""
    history = credit_versions(rep_versions(roster_files), sales)
    spec = TableSpec("rep_history", history.schema, primary_key=("rID", "validFrom"))
    return store.refresh_table(history, spec, store.table_location(root, "history", spec.name))
