SELECT quarter, 'Vexaprolin' AS productName, CAST(SUM(total) AS DECIMAL(28,2)) AS totalSales
FROM matched_sales WHERE year = 2021 AND product = 'Vexaprolin' GROUP BY quarter ORDER BY quarter
