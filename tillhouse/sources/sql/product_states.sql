-- One row per SKU and snapshot date.
product_states AS (
    SELECT sku, dt, sale_price, regular_price, name, category
    FROM product_snapshots
    WHERE sku IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sku, dt
        ORDER BY sale_price DESC NULLS LAST, regular_price DESC NULLS LAST,
            name DESC NULLS LAST, category DESC NULLS LAST
    ) = 1
)
