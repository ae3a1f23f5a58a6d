WITH measures AS (
    SELECT 'product_snapshots' AS table_name, dt,
        unnest(['regular_price', 'sale_price', 'discount_pct']) AS column_name,
        unnest([regular_price, sale_price, discount_pct]) AS value
    FROM product_snapshots
    UNION ALL
    SELECT 'store_inventory', dt,
        unnest(['stock_on_hand', 'stock_reserved']), unnest([stock_on_hand, stock_reserved])
    FROM store_inventory
    UNION ALL
    SELECT 'store_transactions', dt,
        unnest(['quantity', 'unit_price', 'total_price']),
        unnest([quantity, unit_price, total_price])
    FROM store_transactions
)
SELECT table_name, column_name, dt, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count, min(value) AS min_value, max(value) AS max_value,
    avg(value) AS mean_value, stddev_samp(value) AS stddev_value
FROM measures
GROUP BY ALL
