-- One row per SKU and snapshot date with two positive prices.
observations AS (
    SELECT sku, dt, sale_price, regular_price, sale_price < regular_price AS promoted
    FROM product_snapshots
    WHERE sku IS NOT NULL AND sale_price > 0 AND regular_price > 0
    QUALIFY row_number() OVER (
        PARTITION BY sku, dt ORDER BY sale_price DESC, regular_price DESC
    ) = 1
)
