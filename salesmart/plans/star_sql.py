"""Questions asked as SQL text over star tables registered as views.

Analysts keep their questions as SQL over the star (``dimDate``, ``dimRep``,
``rep_facts``); values such as the number of reps to keep are bound as named
parameters rather than pasted into the text. Catalyst plans the text like any
DataFrame query, so the fact scan, the broadcast date lookup and the partial
aggregation are the same as in the DataFrame version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.sources import store

# Reps ranked 1..k by revenue within each year, summed from the rep facts. A roster
# that repeats an rID under several names reports the least (firstName, surName).
TOP_REPS_BY_YEAR = """
WITH names AS (
    SELECT rID, min(named_struct('firstName', firstName, 'surName', surName)) AS nm
    FROM dimRep GROUP BY rID
),
totals AS (
    SELECT d.year, rf.rID,
           CAST(SUM(rf.totalSales) AS DECIMAL(28,2)) AS totalSales,
           CAST(SUM(rf.totalUnits) AS BIGINT) AS totalUnits,
           CAST(SUM(rf.totalTxns) AS BIGINT) AS totalTxns
    FROM rep_facts rf JOIN dimDate d ON rf.dateID = d.dateID
    GROUP BY d.year, rf.rID
),
ranked AS (
    SELECT t.*, RANK() OVER (PARTITION BY t.year ORDER BY t.totalSales DESC NULLS LAST) AS rk
    FROM totals t
)
SELECT r.year, r.rID, n.nm.firstName AS firstName, n.nm.surName AS surName,
       r.totalSales, r.totalUnits, r.totalTxns
FROM ranked r JOIN names n ON r.rID = n.rID
WHERE r.rk <= :k
ORDER BY r.year NULLS FIRST, r.rk, r.rID NULLS FIRST
"""


def top_reps_by_year(spark: SparkSession, tables: dict[str, DataFrame], k: int = 5) -> DataFrame:
    """Run ``TOP_REPS_BY_YEAR`` over ``tables`` (``dimDate``, ``dimRep``, ``rep_facts``)."""
    return store.query_tables(spark, TOP_REPS_BY_YEAR, tables, {"k": k})
