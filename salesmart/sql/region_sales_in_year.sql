SELECT year, territory, CAST(SUM(total) AS DECIMAL(28,2)) AS totalSales
FROM matched_sales WHERE year = 2022 AND territory = 'EMEA' GROUP BY year, territory
