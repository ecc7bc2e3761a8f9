, t AS (SELECT year, territory, totalSales FROM by_year_region WHERE year IS NOT NULL)
SELECT t.year, t.territory, t.totalSales,
       CAST(t.totalSales - p.totalSales AS DECIMAL(28,2)) AS change,
       CASE WHEN p.totalSales <> 0
            THEN CAST(100 AS DOUBLE) * CAST(CAST(t.totalSales - p.totalSales AS DECIMAL(28,2)) AS DOUBLE)
                 / CAST(p.totalSales AS DOUBLE) END AS changePct,
       CAST(rank() OVER (PARTITION BY t.year ORDER BY t.totalSales DESC NULLS LAST) AS INTEGER) AS salesRank
FROM t LEFT JOIN t p ON p.territory IS NOT DISTINCT FROM t.territory AND p.year = t.year - 1
