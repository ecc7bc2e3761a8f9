SELECT 'totalSales' AS measure, CAST(year AS VARCHAR) AS x, territory AS series, CAST(totalSales AS DOUBLE) AS value
FROM by_year_region
UNION ALL
SELECT 'totalUnits', CAST(year AS VARCHAR), territory, CAST(totalUnits AS DOUBLE) FROM by_year_region
