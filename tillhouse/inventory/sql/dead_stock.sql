WITH {{positions}},
today AS (SELECT max(dt) FROM positions),
sold AS (FROM store_transactions WHERE quantity > 0 AND dt <= (FROM today)),
recent AS (FROM sold WHERE dt > (FROM today) - 28)
SELECT sku, store_id, stock_on_hand,
    (SELECT max(dt) FROM sold s WHERE s.sku = p.sku AND s.store_id = p.store_id) AS last_sale_dt,
    (SELECT count(DISTINCT store_id) FROM recent r WHERE r.sku = p.sku) AS other_stores_selling,
    (
        stock_on_hand * (
            SELECT sale_price::DECIMAL(18, 2) FROM product_snapshots c WHERE c.sku = p.sku
            ORDER BY c.dt DESC, sale_price DESC NULLS LAST LIMIT 1
        )
    )::DOUBLE AS stock_value
FROM positions p
ANTI JOIN recent USING (sku, store_id)
SEMI JOIN (FROM store_inventory WHERE dt <= (FROM today) - 28) USING (sku, store_id)
WHERE p.dt = (FROM today) AND stock_on_hand > 0
