SELECT quarter, CAST(SUM(total) AS DECIMAL(28,2)) AS totalSales
FROM matched_sales WHERE year = 2022 GROUP BY quarter ORDER BY quarter
