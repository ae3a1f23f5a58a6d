-- The last count of each day, SKU and store.
positions AS (
    SELECT *, stock_on_hand::BIGINT - stock_reserved AS available
    FROM store_inventory
    QUALIFY row_number() OVER (PARTITION BY dt, sku, store_id ORDER BY ingested_at DESC) = 1
)
