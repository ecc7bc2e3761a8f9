SELECT year, rID, nm.f AS firstName, nm.s AS surName, totalSales, totalUnits, totalTxns
FROM (SELECT *, rank() OVER (PARTITION BY year ORDER BY totalSales DESC NULLS LAST) AS rk
      FROM rep_year_totals)
WHERE rk <= 5
ORDER BY year NULLS FIRST, rk, rID
