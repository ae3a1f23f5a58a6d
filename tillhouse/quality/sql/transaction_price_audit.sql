WITH {{current_sales}},
prices AS (
    SELECT sku, dt AS catalog_dt, max(sale_price) AS catalog_price
    FROM product_snapshots
    GROUP BY ALL
)
SELECT transaction_id, dt, s.sku, store_id, quantity, unit_price, catalog_dt, catalog_price,
    ((unit - catalog_price::DECIMAL(18, 2)) * quantity)::DOUBLE AS overcharge,
    catalog_dt < dt AS stale_catalog
FROM sales s
ASOF JOIN prices p ON p.sku = s.sku AND s.dt >= p.catalog_dt
WHERE unit <> catalog_price::DECIMAL(18, 2)
