SELECT CAST(row_number() OVER (ORDER BY sourceID NULLS FIRST, txnID NULLS FIRST, saleDate NULLS FIRST,
           repID NULLS FIRST, cID NULLS FIRST, pID NULLS FIRST, cuID NULLS FIRST, qty NULLS FIRST,
           total NULLS FIRST) AS BIGINT) AS sID,
       repID, cID, pID, saleDate, qty, total, cuID, txnID, sourceID
FROM (
    SELECT s.repID, c.cID, p.pID, s.saleDate, s.qty, s.total, cu.cuID, s.txnID, so.sourceID
    FROM staged_txns s
    JOIN lk_customers c ON s.customer IS NOT DISTINCT FROM c.customerName
    JOIN lk_products p ON s.product IS NOT DISTINCT FROM p.productName
    JOIN lk_currencies cu ON s.currency IS NOT DISTINCT FROM cu.currency
    JOIN lk_sources so ON s.sourceFile IS NOT DISTINCT FROM so.sourceFile
)
