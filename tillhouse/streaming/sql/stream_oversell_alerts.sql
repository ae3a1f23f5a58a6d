SELECT DISTINCT transaction_id, t.ingested_at AS sale_ingested_at,
    i.ingested_at AS count_ingested_at, dt, sku, store_id, quantity,
    stock_on_hand::BIGINT - stock_reserved AS available
FROM store_transactions t
JOIN store_inventory i USING (dt, sku, store_id)
WHERE t.ingested_at BETWEEN i.ingested_at AND i.ingested_at + INTERVAL 24 HOUR
    AND quantity > 0
    AND quantity > available
