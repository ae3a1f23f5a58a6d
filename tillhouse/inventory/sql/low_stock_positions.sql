WITH {{positions}}
SELECT dt, sku, store_id, stock_on_hand, stock_reserved, available, 10 - available AS shortfall
FROM positions
WHERE available < 10
