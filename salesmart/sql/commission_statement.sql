, quarterly AS (
    SELECT repID, CAST(year(saleDate) AS INTEGER) AS year, CAST(quarter(saleDate) AS INTEGER) AS quarter, currency, SUM(total) AS total
    FROM staged_txns GROUP BY ALL
)
SELECT r.rID AS "rID", q.year, q.quarter, q.currency, CAST(SUM(q.total) AS DECIMAL(28,2)) AS "totalSales",
       SUM(CAST(q.total AS DOUBLE) * r.commission) AS commission
FROM quarterly q JOIN staged_reps r ON q.repID = r.rID
GROUP BY r.rID, q.year, q.quarter, q.currency
