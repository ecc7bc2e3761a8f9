SELECT sID,
       CASE WHEN repID IN (SELECT rID FROM staged_reps WHERE rID % 10 = 0) THEN NULL ELSE repID END AS repID,
       cID, pID, saleDate, qty, total, cuID, txnID, sourceID
FROM sales_table
