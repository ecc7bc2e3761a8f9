SELECT rID, nm.f AS firstName, nm.s AS surName, totalSales
FROM (SELECT *, rank() OVER (ORDER BY totalSales DESC NULLS LAST) AS rk
      FROM rep_year_totals WHERE year = 2022)
WHERE rk = 1
ORDER BY rID
