WITH {{positions}},
priced AS (
    SELECT p.dt, store_id, stock_on_hand, category, sale_price
    FROM positions p
    LEFT JOIN product_snapshots c ON c.sku = p.sku AND c.dt <= p.dt
    WHERE stock_on_hand > 0
    QUALIFY row_number() OVER (
        PARTITION BY p.dt, p.sku, store_id
        ORDER BY c.dt DESC, sale_price DESC NULLS LAST, category DESC NULLS LAST
    ) = 1
)
SELECT dt, store_id, category, sum(stock_on_hand)::BIGINT AS units_on_hand,
    sum(if(sale_price > 0, stock_on_hand * sale_price::DECIMAL(18, 2), 0))::DOUBLE AS stock_value,
    sum(if(sale_price > 0, 0, stock_on_hand))::BIGINT AS unpriced_units
FROM priced
GROUP BY ALL
