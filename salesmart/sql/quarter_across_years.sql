, t AS (SELECT * FROM by_year_quarter WHERE year IS NOT NULL)
SELECT t.year, t.quarter,
       CAST(t.totalSales - p.totalSales AS DECIMAL(28,2)) AS salesChange,
       CAST(t.totalUnits - p.totalUnits AS BIGINT) AS unitsChange
FROM t LEFT JOIN t p ON p.quarter = t.quarter AND p.year = t.year - 1
