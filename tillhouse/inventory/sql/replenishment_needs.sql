WITH {{positions}},
demand AS (
    SELECT sku, store_id, sum(quantity)::BIGINT AS units
    FROM store_transactions
    WHERE quantity > 0 AND (SELECT max(dt) FROM positions) - dt BETWEEN 1 AND 28
    GROUP BY ALL
),
stock AS (
    SELECT sku, store_id, dt AS counted_dt,
        greatest(stock_on_hand::BIGINT - coalesce(stock_reserved, 0), 0) AS available,
        coalesce(units, 0) AS units_28d
    FROM positions
    LEFT JOIN demand USING (sku, store_id)
    WHERE stock_on_hand IS NOT NULL
    QUALIFY dt = max(dt) OVER (PARTITION BY sku, store_id)
)
SELECT *, available * 28 / nullif(units_28d, 0) AS days_of_supply,
    greatest((units_28d + 1) // 2 - available, 0) AS order_units
FROM stock
