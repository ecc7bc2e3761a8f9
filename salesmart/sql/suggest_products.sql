, pairs AS (
    SELECT customer, country, product, max(saleDate) FILTER (saleDate < DATE '2024-01-01') AS lastBefore,
           bool_or(saleDate >= DATE '2024-01-01') AS after
    FROM staged_txns WHERE saleDate IS NOT NULL AND customer IS NOT NULL AND product IS NOT NULL GROUP BY ALL
),
demand AS (
    SELECT product, COUNT(*) + COUNT(*) FILTER (lastBefore >= DATE '2023-01-01') AS score
    FROM pairs WHERE lastBefore IS NOT NULL GROUP BY product
),
buyers AS (SELECT DISTINCT customer, country FROM pairs WHERE lastBefore IS NOT NULL),
ranked AS (
    SELECT b.customer, b.country, d.product, coalesce(p.after, false) AS bought,
           row_number() OVER (PARTITION BY b.customer, b.country ORDER BY d.score DESC, d.product) AS rank
    FROM buyers b CROSS JOIN demand d
    LEFT JOIN pairs p ON p.customer = b.customer AND p.country IS NOT DISTINCT FROM b.country AND p.product = d.product
    WHERE p.lastBefore IS NULL
)
SELECT customer AS "customerName", country, CAST(rank AS INTEGER) AS rank, product, bought FROM ranked WHERE rank <= 5
