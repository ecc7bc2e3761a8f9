, dated AS (SELECT customer, country, date_trunc('quarter', saleDate) AS q, total FROM staged_txns WHERE saleDate IS NOT NULL),
cohorts AS (SELECT customer, country, min(q) AS cohortStart FROM dated GROUP BY customer, country),
sizes AS (SELECT cohortStart, COUNT(*) AS size FROM cohorts GROUP BY cohortStart)
SELECT CAST(c.cohortStart AS DATE) AS "cohortStart", CAST(datediff('quarter', c.cohortStart, d.q) AS INTEGER) AS "quartersLater",
       COUNT(DISTINCT {'name': d.customer, 'country': d.country}) AS customers,
       COUNT(DISTINCT {'name': d.customer, 'country': d.country}) / any_value(s.size) AS retention,
       CAST(SUM(d.total) AS DECIMAL(28,2)) AS "totalSales"
FROM dated d
JOIN cohorts c ON d.customer IS NOT DISTINCT FROM c.customer AND d.country IS NOT DISTINCT FROM c.country
JOIN sizes s ON s.cohortStart = c.cohortStart
GROUP BY c.cohortStart, datediff('quarter', c.cohortStart, d.q)
