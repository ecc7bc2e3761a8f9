-- Staging of the main feed and the shared lookups, as DuckDB common table
-- expressions over the views txn_rows and roster_rows. Each query file continues
-- this WITH list (starting with a comma) or starts its final SELECT.
staged_txns AS (
    SELECT
        CASE WHEN regexp_matches(txn_id, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
             THEN TRY_CAST(trunc(TRY_CAST(txn_id AS DOUBLE)) AS INTEGER) END AS txnID,
        CASE WHEN regexp_matches(regexp_replace(rep_id, 'r', '', 'g'), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
             THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(rep_id, 'r', '', 'g') AS DOUBLE)) AS INTEGER) END AS repID,
        customer,
        country,
        product,
        CASE WHEN regexp_matches(qty, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
             THEN TRY_CAST(trunc(TRY_CAST(qty AS DOUBLE)) AS INTEGER) END AS qty,
        CASE WHEN regexp_matches(total, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
             THEN TRY_CAST(total AS DECIMAL(18,2)) END AS total,
        currency,
        CASE WHEN regexp_matches(sale_date, '^\s*([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\s*$')
             THEN TRY_CAST(printf('%s-%s-%s',
                 regexp_extract(sale_date, '^\s*([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\s*$', 3),
                 lpad(regexp_extract(sale_date, '^\s*([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\s*$', 1), 2, '0'),
                 lpad(regexp_extract(sale_date, '^\s*([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\s*$', 2), 2, '0')) AS DATE)
             END AS saleDate,
        file_name AS sourceFile
    FROM txn_rows
    WHERE regexp_matches(file_name, 'pharmaSalesTxn.*\.xml$')
),
roster_reps AS (
    SELECT
        file_name,
        CASE WHEN regexp_matches(regexp_replace(rid, 'r', '', 'g'), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
             THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(rid, 'r', '', 'g') AS DOUBLE)) AS INTEGER) END AS rID,
        first_name AS firstName,
        sur_name AS surName,
        territory,
        CASE WHEN regexp_matches(commission, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
             THEN TRY_CAST(commission AS DOUBLE) END AS commission
    FROM roster_rows
    WHERE regexp_matches(file_name, 'pharmaReps.*\.xml$')
),
staged_reps AS (
    SELECT rID, firstName, surName, territory, commission
    FROM roster_reps
    WHERE file_name = (SELECT min(file_name) FROM roster_reps)
),
matched_sales AS (
    SELECT s.*, r.rID, r.firstName, r.surName, r.territory,
           CAST(year(s.saleDate) AS INTEGER) AS year,
           CAST(quarter(s.saleDate) AS INTEGER) AS quarter
    FROM staged_txns s JOIN staged_reps r ON s.repID = r.rID
),
lk_customers AS (
    SELECT CAST(row_number() OVER (ORDER BY customerName NULLS FIRST, country NULLS FIRST) AS BIGINT) AS cID,
           customerName, country
    FROM (SELECT DISTINCT customer AS customerName, country FROM staged_txns)
),
lk_products AS (
    SELECT CAST(row_number() OVER (ORDER BY productName NULLS FIRST) AS BIGINT) AS pID, productName
    FROM (SELECT DISTINCT product AS productName FROM staged_txns)
),
lk_currencies AS (
    SELECT CAST(row_number() OVER (ORDER BY currency NULLS FIRST) AS BIGINT) AS cuID, currency
    FROM (SELECT DISTINCT currency FROM staged_txns)
),
lk_sources AS (
    SELECT CAST(row_number() OVER (ORDER BY sourceFile NULLS FIRST) AS BIGINT) AS sourceID, sourceFile
    FROM (SELECT DISTINCT sourceFile FROM staged_txns)
),
sales_table AS (
    SELECT CAST(row_number() OVER (ORDER BY sourceID NULLS FIRST, txnID NULLS FIRST, saleDate NULLS FIRST,
               repID NULLS FIRST, cID NULLS FIRST, pID NULLS FIRST, cuID NULLS FIRST, qty NULLS FIRST,
               total NULLS FIRST) AS BIGINT) AS sID,
           repID, cID, pID, saleDate, qty, total, cuID, txnID, sourceID
    FROM (
        SELECT s.repID, c.cID, p.pID, s.saleDate, s.qty, s.total, cu.cuID, s.txnID, so.sourceID
        FROM staged_txns s
        JOIN lk_customers c ON s.customer IS NOT DISTINCT FROM c.customerName AND s.country IS NOT DISTINCT FROM c.country
        JOIN lk_products p ON s.product IS NOT DISTINCT FROM p.productName
        JOIN lk_currencies cu ON s.currency IS NOT DISTINCT FROM cu.currency
        JOIN lk_sources so ON s.sourceFile IS NOT DISTINCT FROM so.sourceFile
    )
),
dim_date AS (
    SELECT CAST(row_number() OVER (ORDER BY saleDate NULLS FIRST) AS BIGINT) AS dateID, saleDate,
           CAST(year(saleDate) AS INTEGER) AS year, CAST(quarter(saleDate) AS INTEGER) AS quarter
    FROM (SELECT DISTINCT saleDate FROM staged_txns)
),
dim_region AS (
    SELECT CAST(row_number() OVER (ORDER BY territory NULLS FIRST) AS BIGINT) AS regionID, territory
    FROM (SELECT DISTINCT territory FROM staged_reps)
),
sales_facts_table AS (
    SELECT CAST(row_number() OVER (ORDER BY d.dateID, rg.regionID) AS BIGINT) AS sfID,
           d.dateID, rg.regionID, g.totalSales, g.totalUnits
    FROM (SELECT saleDate, territory, CAST(SUM(total) AS DECIMAL(28,2)) AS totalSales,
                 CAST(SUM(qty) AS BIGINT) AS totalUnits
          FROM matched_sales GROUP BY saleDate, territory) g
    JOIN dim_date d ON g.saleDate IS NOT DISTINCT FROM d.saleDate
    JOIN dim_region rg ON g.territory IS NOT DISTINCT FROM rg.territory
),
rep_facts_table AS (
    SELECT CAST(row_number() OVER (ORDER BY d.dateID, g.rID, p.pID) AS BIGINT) AS rfID,
           d.dateID, g.rID, p.pID, g.totalSales, g.totalUnits, g.totalTxns
    FROM (SELECT saleDate, rID, product, CAST(SUM(total) AS DECIMAL(28,2)) AS totalSales,
                 CAST(SUM(qty) AS BIGINT) AS totalUnits, CAST(COUNT(*) AS BIGINT) AS totalTxns
          FROM matched_sales GROUP BY saleDate, rID, product) g
    JOIN lk_products p ON g.product IS NOT DISTINCT FROM p.productName
    JOIN dim_date d ON g.saleDate IS NOT DISTINCT FROM d.saleDate
),
rep_year_totals AS (
    SELECT year, rID, min({'f': firstName, 's': surName}) AS nm,
           CAST(SUM(total) AS DECIMAL(28,2)) AS totalSales,
           CAST(SUM(qty) AS BIGINT) AS totalUnits,
           CAST(COUNT(*) AS BIGINT) AS totalTxns
    FROM matched_sales GROUP BY year, rID
),
by_year_quarter AS (
    SELECT year, quarter, CAST(SUM(total) AS DECIMAL(28,2)) AS totalSales, CAST(SUM(qty) AS BIGINT) AS totalUnits
    FROM matched_sales GROUP BY year, quarter
),
by_year_region AS (
    SELECT year, territory, CAST(SUM(total) AS DECIMAL(28,2)) AS totalSales, CAST(SUM(qty) AS BIGINT) AS totalUnits
    FROM matched_sales GROUP BY year, territory
),
rep_ranks AS (
    SELECT year, rID,
           CAST(rank() OVER (PARTITION BY year ORDER BY totalSales DESC NULLS LAST) AS INTEGER) AS salesRank,
           CAST(rank() OVER (PARTITION BY year ORDER BY totalUnits DESC NULLS LAST) AS INTEGER) AS unitsRank,
           CAST(rank() OVER (PARTITION BY year ORDER BY totalTxns DESC NULLS LAST) AS INTEGER) AS txnsRank
    FROM rep_year_totals WHERE year IS NOT NULL
)
