SELECT sourceFile, txnID, repID FROM staged_txns s
WHERE repID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staged_reps r WHERE r.rID = s.repID)
