SELECT 'staged' AS layer, CAST(SUM(total) AS DECIMAL(28,2)) AS totalSales, CAST(SUM(qty) AS BIGINT) AS totalUnits,
       CAST(COUNT(*) AS BIGINT) AS totalTxns FROM staged_txns
UNION ALL
SELECT 'sales', CAST(SUM(total) AS DECIMAL(28,2)), CAST(SUM(qty) AS BIGINT), CAST(COUNT(*) AS BIGINT) FROM sales_table
UNION ALL
SELECT 'unmatched', CAST(SUM(total) AS DECIMAL(28,2)), CAST(SUM(qty) AS BIGINT), CAST(COUNT(*) AS BIGINT)
FROM staged_txns s WHERE NOT EXISTS (SELECT 1 FROM staged_reps r WHERE r.rID = s.repID)
UNION ALL
SELECT 'sales_facts', CAST(SUM(totalSales) AS DECIMAL(28,2)), CAST(SUM(totalUnits) AS BIGINT), CAST(NULL AS BIGINT)
FROM sales_facts_table
UNION ALL
SELECT 'rep_facts', CAST(SUM(totalSales) AS DECIMAL(28,2)), CAST(SUM(totalUnits) AS BIGINT), CAST(SUM(totalTxns) AS BIGINT)
FROM rep_facts_table
