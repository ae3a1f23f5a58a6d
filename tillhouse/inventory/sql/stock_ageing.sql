WITH {{positions}},
steps AS (
    SELECT sku, store_id, dt,
        greatest(stock_on_hand, 0)::BIGINT
            - lag(greatest(stock_on_hand, 0), 1, 0) OVER (PARTITION BY sku, store_id ORDER BY dt)
            AS step
    FROM positions
    WHERE stock_on_hand IS NOT NULL
)
-- A lot keeps what all falls together have not taken of the units received up to and with it.
SELECT sku, store_id, dt AS received_dt,
    least(
        step, sum(greatest(step, 0)) OVER (pair ORDER BY dt) + sum(least(step, 0)) OVER pair
    )::BIGINT AS units_left,
    (max(dt) OVER pair - dt)::INT AS age_days
FROM steps
WINDOW pair AS (PARTITION BY sku, store_id)
QUALIFY units_left > 0
