, t AS (SELECT year, rID, totalSales FROM rep_year_totals WHERE year IS NOT NULL)
SELECT t.year, t.rID, t.totalSales,
       CAST(t.totalSales - p.totalSales AS DECIMAL(28,2)) AS change,
       CASE WHEN p.totalSales <> 0
            THEN CAST(100 AS DOUBLE) * CAST(CAST(t.totalSales - p.totalSales AS DECIMAL(28,2)) AS DOUBLE)
                 / CAST(p.totalSales AS DOUBLE) END AS changePct
FROM t LEFT JOIN t p ON p.rID = t.rID AND p.year = t.year - 1
