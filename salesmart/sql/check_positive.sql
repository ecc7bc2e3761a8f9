SELECT sourceFile, txnID, qty, total,
       CASE WHEN qty <= 0 AND total <= 0 THEN 'both' WHEN qty <= 0 THEN 'qty' ELSE 'total' END AS rule
FROM staged_txns WHERE qty <= 0 OR total <= 0
