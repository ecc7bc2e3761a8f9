SELECT * FROM by_year_quarter ORDER BY year NULLS FIRST, quarter NULLS FIRST
