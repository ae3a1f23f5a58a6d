WITH {{line_documents}},
{{typed_products}},
checked AS (
    SELECT *,
        CASE
            WHEN dt IS NULL THEN 'bad_date'
            WHEN doc IS NULL THEN 'bad_json'
            WHEN sku IS NULL THEN 'bad_sku'
            WHEN (regular_price >= 0 AND sale_price >= 0) IS NOT TRUE THEN 'bad_price'
            WHEN sale_price > regular_price THEN 'sale_above_regular'
        END AS fault
    FROM typed
)
SELECT file_path, line_no, coalesce(fault, 'repeated_sku') AS reason, raw_line
FROM checked
QUALIFY fault IS NOT NULL
    OR row_number() OVER (PARTITION BY file_path, sku, fault ORDER BY line_no) > 1
