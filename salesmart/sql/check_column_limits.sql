SELECT DISTINCT tableName, columnName, value, CAST(length(value) AS INTEGER) AS length
FROM (
    SELECT 'dimProduct' AS tableName, 'productName' AS columnName, productName AS value FROM lk_products
    UNION ALL SELECT 'dimRep', 'firstName', firstName FROM staged_reps
    UNION ALL SELECT 'dimRep', 'surName', surName FROM staged_reps
    UNION ALL SELECT 'dimRegion', 'territory', territory FROM staged_reps
)
WHERE length(value) > 100
