SELECT year, quarter,
       CAST(rank() OVER (PARTITION BY year ORDER BY totalSales DESC NULLS LAST) AS INTEGER) AS salesRank,
       CAST(rank() OVER (PARTITION BY year ORDER BY totalUnits DESC NULLS LAST) AS INTEGER) AS unitsRank
FROM by_year_quarter WHERE year IS NOT NULL
