WITH {{positions}},
{{current_sales}},
running AS (
    SELECT dt, sku, store_id, ts, sum(quantity) OVER (shelf ORDER BY ts) AS so_far,
        sum(quantity) OVER shelf AS whole_day
    FROM sales
    WHERE ts IS NOT NULL
    WINDOW shelf AS (PARTITION BY dt, sku, store_id)
)
SELECT dt, sku, store_id, stock_on_hand, ts AS sellout_ts, so_far::BIGINT AS units_at_sellout,
    (whole_day - so_far)::BIGINT AS units_after
FROM positions
JOIN running USING (dt, sku, store_id)
WHERE stock_on_hand > 0 AND so_far >= stock_on_hand
QUALIFY row_number() OVER (PARTITION BY dt, sku, store_id ORDER BY ts) = 1
