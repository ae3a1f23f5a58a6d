WITH {{sales}},
skus AS (SELECT sku, coalesce(sum(total), 0) AS amount FROM sales GROUP BY sku),
ranked AS (
    SELECT *, row_number() OVER best_first AS revenue_rank, sum(amount) OVER best_first AS so_far,
        sum(greatest(amount, 0)) OVER () AS overall
    FROM skus
    WINDOW best_first AS (ORDER BY amount DESC, sku)
)
SELECT sku, amount::DOUBLE AS revenue, revenue_rank,
    CASE WHEN amount > 0 THEN so_far / overall END AS cumulative_share,
    CASE
        WHEN amount > 0 AND (so_far - amount) * 100 < overall * 80 THEN 'A'
        WHEN amount > 0 AND (so_far - amount) * 100 < overall * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
