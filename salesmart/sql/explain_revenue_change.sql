, sold AS (
    SELECT year(saleDate) AS y, product, SUM(total) AS t, SUM(qty) AS u
    FROM staged_txns WHERE saleDate IS NOT NULL AND total IS NOT NULL AND qty > 0 GROUP BY ALL
),
yearly AS (SELECT y, SUM(t) / SUM(u) AS price FROM sold GROUP BY y),
pairs AS (
    SELECT coalesce(a.y, b.y + 1) AS y, coalesce(a.product, b.product) AS product,
           coalesce(a.t, 0) AS t, coalesce(a.u, 0) AS u, coalesce(b.t, 0) AS t0, coalesce(b.u, 0) AS u0,
           coalesce(a.t / a.u, b.t / b.u) AS p, coalesce(b.t / b.u, a.t / a.u) AS p0
    FROM sold a FULL JOIN sold b ON a.y = b.y + 1 AND coalesce(a.product, chr(1)) = coalesce(b.product, chr(1))
)
SELECT CAST(x.y AS INTEGER) AS year, x.product, CAST(t - t0 AS DECIMAL(28,2)) AS change,
       CAST((u - u0) * past.price AS DOUBLE) AS "volumeEffect",
       CAST((u - u0) * (p0 - past.price) AS DOUBLE) AS "mixEffect", CAST((p - p0) * u AS DOUBLE) AS "priceEffect"
FROM pairs x JOIN yearly now ON now.y = x.y JOIN yearly past ON past.y = x.y - 1
