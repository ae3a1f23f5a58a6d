WITH {{sales}},
gaps AS (
    SELECT *, 'unknown_sku' AS gap FROM sales ANTI JOIN product_snapshots USING (sku)
    UNION ALL
    SELECT *, 'not_yet_listed'
    FROM sales s
    WHERE EXISTS (FROM product_snapshots p WHERE p.sku = s.sku)
        AND NOT EXISTS (FROM product_snapshots p WHERE p.sku = s.sku AND p.dt <= s.dt)
    UNION ALL
    SELECT *, 'no_stock_row' FROM sales ANTI JOIN store_inventory USING (dt, sku, store_id)
)
SELECT sku, store_id, gap, count(*) AS transaction_rows, min(dt) AS first_dt, max(dt) AS last_dt,
    coalesce(sum(total), 0)::DOUBLE AS revenue
FROM gaps
GROUP BY ALL
