, texts AS (
    SELECT 'product' AS field, product AS spelling FROM staged_txns
    UNION ALL SELECT 'customer', customer FROM staged_txns
    UNION ALL SELECT 'currency', currency FROM staged_txns
    UNION ALL SELECT 'territory', territory FROM staged_reps
),
used AS (
    SELECT field, spelling, trim(spelling, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS trimmed, COUNT(*) AS uses
    FROM texts WHERE spelling IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT field, trimmed, row_number() OVER (PARTITION BY field, lower(trimmed) ORDER BY SUM(uses) DESC, trimmed) AS place
    FROM used GROUP BY field, trimmed
)
SELECT u.field, u.spelling, r.trimmed AS standard, u.uses
FROM used u JOIN ranked r ON u.field = r.field AND lower(u.trimmed) = lower(r.trimmed) AND r.place = 1
