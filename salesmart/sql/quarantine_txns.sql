, numbered AS (SELECT *, row_number() OVER () AS n FROM txn_rows WHERE regexp_matches(file_name, 'pharmaSalesTxn.*\.xml$')),
typed AS (SELECT *, row_number() OVER () AS n FROM staged_txns),
marked AS (
    SELECT r.*, concat_ws(',',
        CASE WHEN r.txn_id IS NOT NULL AND t.txnID IS NULL THEN 'txn_id' END,
        CASE WHEN r.rep_id IS NOT NULL AND (t.repID IS NULL OR t.repID NOT IN (SELECT rID FROM staged_reps WHERE rID IS NOT NULL)) THEN 'rep_id' END,
        CASE WHEN r.sale_date IS NOT NULL AND t.saleDate IS NULL THEN 'sale_date' END,
        CASE WHEN (r.qty IS NOT NULL AND t.qty IS NULL) OR t.qty <= 0 THEN 'qty' END,
        CASE WHEN (r.total IS NOT NULL AND t.total IS NULL) OR t.total <= 0 THEN 'total' END) AS "badFields"
    FROM numbered r JOIN typed t ON r.n = t.n
)
SELECT * EXCLUDE (n) FROM marked WHERE "badFields" <> ''
