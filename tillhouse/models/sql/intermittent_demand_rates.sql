WITH demand AS (
    SELECT sku, store_id, dt, sum(quantity)::DOUBLE AS size,
        coalesce(
            dt - lag(dt) OVER (PARTITION BY sku, store_id ORDER BY dt),
            dt - (SELECT min(dt) FROM store_transactions) + 1
        )::DOUBLE AS gap
    FROM store_transactions
    WHERE quantity > 0
    GROUP BY sku, store_id, dt
)
SELECT sku, store_id, count(*) AS demand_days,
    list_reduce(list(size ORDER BY dt), lambda a, b: 0.9 * a + 0.1 * b) AS smoothed_size,
    list_reduce(list(gap ORDER BY dt), lambda a, b: 0.9 * a + 0.1 * b) AS smoothed_interval,
    smoothed_size / smoothed_interval AS daily_rate
FROM demand
GROUP BY sku, store_id
