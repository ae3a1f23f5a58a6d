-- The rows of typed as rows of the product table.
curated AS (
    SELECT sku, name, NULL::VARCHAR AS brand, regular_price, sale_price,
        sale_price < regular_price AS on_sale, category,
        NULL::DOUBLE AS review_average, NULL::BOOLEAN AS online_availability,
        CASE WHEN regular_price > 0 THEN (regular_price - sale_price) / regular_price * 100
            ELSE 0 END AS discount_pct,
        dt
    FROM typed
)
