SELECT 'totalSales' AS measure, CAST(quarter AS VARCHAR) AS x, CAST(year AS VARCHAR) AS series,
       CAST(totalSales AS DOUBLE) AS value
FROM by_year_quarter
UNION ALL
SELECT 'totalUnits', CAST(quarter AS VARCHAR), CAST(year AS VARCHAR), CAST(totalUnits AS DOUBLE) FROM by_year_quarter
