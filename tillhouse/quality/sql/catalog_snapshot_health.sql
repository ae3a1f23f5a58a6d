WITH sizes AS (
    SELECT dt, count(DISTINCT sku) AS skus,
        count(DISTINCT sku) FILTER (sale_price > 0) AS priced_skus
    FROM product_snapshots
    GROUP BY dt
)
SELECT *, max(skus) OVER recent AS peak_skus, max(priced_skus) OVER recent AS peak_priced_skus,
    CASE
        WHEN skus < 0.8 * peak_skus THEN 'shrunk'
        WHEN priced_skus < 0.8 * peak_priced_skus OR priced_skus = 0 THEN 'unpriced'
        ELSE 'ok'
    END AS status
FROM sizes
WINDOW recent AS (ORDER BY dt ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
