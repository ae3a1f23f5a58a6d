WITH arrivals AS (
    SELECT store_id, dt, ingested_at, true AS is_sale FROM store_transactions
    UNION ALL
    SELECT store_id, dt, ingested_at, false FROM store_inventory
),
grid AS (
    SELECT store_id, unnest(
        (SELECT generate_series(min(dt), max(dt), INTERVAL 1 DAY) FROM arrivals)
    )::DATE AS dt
    FROM (SELECT DISTINCT store_id FROM arrivals)
),
counts AS (
    SELECT store_id, dt, count(*) FILTER (is_sale) AS transaction_rows,
        count(*) FILTER (NOT is_sale) AS inventory_rows,
        count(*) FILTER (epoch_us(ingested_at) >= epoch_us(dt + INTERVAL 30 HOUR)) AS late_rows,
        max(ingested_at) AS last_ingested_at
    FROM grid
    LEFT JOIN arrivals USING (store_id, dt)
    GROUP BY store_id, dt
)
SELECT *,
    CASE
        WHEN transaction_rows = 0 AND inventory_rows = 0 THEN 'missing'
        WHEN transaction_rows = 0 THEN 'no_sales'
        WHEN inventory_rows = 0 THEN 'no_inventory'
        WHEN late_rows > (transaction_rows + inventory_rows) / 10 THEN 'late'
        ELSE 'complete'
    END AS status
FROM counts
