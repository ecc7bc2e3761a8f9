SELECT * FROM staged_txns
