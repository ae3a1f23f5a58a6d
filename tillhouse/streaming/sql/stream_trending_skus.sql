WITH windowed AS (
    SELECT sku, quantity,
        (date_trunc('hour', ts AT TIME ZONE 'UTC') - to_hours(unnest([0, 1, 2]))) AT TIME ZONE 'UTC'
            AS window_start
    FROM store_transactions
    WHERE ts IS NOT NULL AND quantity > 0
)
SELECT window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY sum(quantity) DESC, sku))::INT
        AS units_rank,
    sku, sum(quantity)::BIGINT AS units_sold
FROM windowed
GROUP BY window_start, sku
QUALIFY units_rank <= 5
