, different AS (SELECT DISTINCT * FROM staged_txns),
conflicts AS (
    SELECT sourceFile, txnID FROM different WHERE txnID IS NOT NULL GROUP BY sourceFile, txnID HAVING COUNT(*) > 1
),
once AS (SELECT sourceFile, COUNT(*) AS n, SUM(coalesce(total, 0)) AS total FROM different GROUP BY sourceFile)
SELECT s.sourceFile AS "sourceFile", COUNT(*) AS "salesRows", COUNT(*) - any_value(o.n) AS "repeatedRows",
       CAST(SUM(coalesce(s.total, 0)) - any_value(o.total) AS DECIMAL(28,2)) AS "repeatedSales",
       (SELECT COUNT(*) FROM conflicts c WHERE c.sourceFile = s.sourceFile) AS "conflictingIDs"
FROM staged_txns s JOIN once o ON o.sourceFile = s.sourceFile
GROUP BY s.sourceFile
