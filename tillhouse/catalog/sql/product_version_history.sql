WITH {{product_states}},
starts AS (
    FROM product_states
    QUALIFY lag((sale_price, regular_price, name, category)) OVER (PARTITION BY sku ORDER BY dt)
        IS DISTINCT FROM (sale_price, regular_price, name, category)
)
SELECT sku, (row_number() OVER by_date)::INT AS version_no, name, category, regular_price,
    sale_price, dt AS valid_from, lead(dt) OVER by_date AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW by_date AS (PARTITION BY sku ORDER BY dt)
