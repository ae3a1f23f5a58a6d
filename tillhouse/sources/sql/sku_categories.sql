-- Each SKU's greatest category on its newest snapshot date.
sku_categories AS (
    SELECT sku, category
    FROM product_snapshots
    WHERE sku IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY dt DESC, category DESC NULLS LAST) = 1
)
