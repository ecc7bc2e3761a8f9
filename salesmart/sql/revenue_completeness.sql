, file_months AS (
    SELECT CASE WHEN regexp_matches(total, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
                THEN TRY_CAST(total AS DECIMAL(18,2)) END AS total,
           TRY_CAST(TRY_STRPTIME(trim(sale_date), '%m/%d/%Y') AS DATE) AS saleDate, landed_at
    FROM txn_rows
    WHERE regexp_matches(file_name, 'pharmaSalesTxn.*\.xml$') AND regexp_matches(sale_date, '/[0-9]{4}\s*$')
),
landed AS (
    SELECT CAST(date_trunc('month', saleDate) AS DATE) AS saleMonth,
           datediff('month', saleDate, CAST(landed_at AS DATE)) AS monthsLater, COUNT(*) AS newTxns, coalesce(SUM(total), 0) AS newSales
    FROM file_months WHERE saleDate IS NOT NULL GROUP BY ALL
)
SELECT a.saleMonth AS "saleMonth", CAST(a.monthsLater AS INTEGER) AS "monthsLater", a.newTxns AS "newTxns",
       CAST(a.newSales AS DECIMAL(28,2)) AS "newSales",
       CAST(SUM(b.newSales) FILTER (b.monthsLater <= a.monthsLater) AS DECIMAL(28,2)) AS "knownSales",
       CAST(SUM(b.newSales) FILTER (b.monthsLater <= a.monthsLater) AS DOUBLE) / nullif(CAST(SUM(b.newSales) AS DOUBLE), 0) AS completeness
FROM landed a JOIN landed b ON a.saleMonth = b.saleMonth
GROUP BY a.saleMonth, a.monthsLater, a.newTxns, a.newSales
