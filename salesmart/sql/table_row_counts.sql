, counts AS (
    SELECT 'reps' AS tableName, CAST((SELECT count(*) FROM staged_reps) AS BIGINT) AS rowCount
    UNION ALL SELECT 'products', (SELECT count(*) FROM (SELECT DISTINCT product FROM staged_txns))
    UNION ALL SELECT 'customers', (SELECT count(*) FROM (SELECT DISTINCT customer, country FROM staged_txns))
    UNION ALL SELECT 'sales', (SELECT count(*) FROM staged_txns)
    UNION ALL SELECT 'sources', (SELECT count(*) FROM (SELECT DISTINCT sourceFile FROM staged_txns))
)
SELECT tableName, rowCount, 'Count of ' || tableName || ': ' || CAST(rowCount AS VARCHAR) AS label FROM counts
