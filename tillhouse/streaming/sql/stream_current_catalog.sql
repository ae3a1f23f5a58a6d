WITH {{line_documents}},
{{typed_products}}
SELECT sku, dt, name, category, regular_price, sale_price
FROM typed
WHERE sku IS NOT NULL AND dt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY dt DESC, file_path DESC, line_no DESC) = 1
