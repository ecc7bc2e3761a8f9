SELECT sID, saleDate, qty, total, cuID FROM sales_table
WHERE saleDate BETWEEN DATE '2022-01-01' AND DATE '2022-03-31'
ORDER BY sID LIMIT 10
