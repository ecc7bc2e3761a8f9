SELECT year, territory, totalSales FROM by_year_region ORDER BY year NULLS FIRST, territory NULLS FIRST
