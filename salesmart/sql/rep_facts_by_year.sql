SELECT d.year, rf.rID,
       CAST(SUM(rf.totalSales) AS DECIMAL(28,2)) AS totalSales,
       CAST(SUM(rf.totalUnits) AS BIGINT) AS totalUnits,
       CAST(SUM(rf.totalTxns) AS BIGINT) AS totalTxns
FROM rep_facts_table rf JOIN dim_date d ON rf.dateID = d.dateID
GROUP BY d.year, rf.rID
ORDER BY d.year NULLS FIRST, rf.rID
