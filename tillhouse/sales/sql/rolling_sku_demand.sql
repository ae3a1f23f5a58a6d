WITH grid AS (
    SELECT sku, unnest(
        generate_series(min(dt), (SELECT max(dt) FROM store_transactions), INTERVAL 1 DAY)
    )::DATE AS dt
    FROM store_transactions
    GROUP BY sku
)
SELECT g.sku, g.dt,
    coalesce(sum(quantity) FILTER (t.dt = g.dt), 0)::BIGINT AS units_sold,
    coalesce(sum(quantity) FILTER (t.dt > g.dt - 7), 0)::BIGINT AS units_7d,
    coalesce(sum(quantity), 0)::BIGINT AS units_28d,
    count(DISTINCT store_id) FILTER (t.dt > g.dt - 7 AND quantity > 0) AS stores_7d
FROM grid g
LEFT JOIN store_transactions t ON t.sku = g.sku AND t.dt BETWEEN g.dt - 27 AND g.dt
GROUP BY g.sku, g.dt
