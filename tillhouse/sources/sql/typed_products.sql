-- The rows of docs with the typed fields of the product in doc.
typed AS (
    SELECT * EXCLUDE (sku_text, regular_text, sale_text),
        CASE WHEN regexp_full_match(sku_text, ' *[+-]?\d+ *')
            THEN try_cast(sku_text AS BIGINT) END AS sku,
        doc ->> '$.name' AS name,
        CASE WHEN json_type(doc, '$.regularPrice') = 'DOUBLE'
                OR regexp_full_match(regular_text, ' *[+-]?(\d+\.?\d*|\.\d+) *')
            THEN regular_text::DOUBLE END AS regular_price,
        CASE WHEN json_type(doc, '$.salePrice') = 'DOUBLE'
                OR regexp_full_match(sale_text, ' *[+-]?(\d+\.?\d*|\.\d+) *')
            THEN sale_text::DOUBLE END AS sale_price,
        doc ->> '$.categoryPath[1].name' AS category,
        CASE WHEN json_type(doc, '$.categoryPath') = 'ARRAY'
            THEN list_transform(
                json_extract(doc, '$.categoryPath[*]'),
                lambda step: json_extract_string(step, '$.name')
            ) END AS category_path
    FROM (
        SELECT *,
            doc ->> '$.sku' AS sku_text,
            doc ->> '$.regularPrice' AS regular_text,
            doc ->> '$.salePrice' AS sale_text
        FROM docs
    )
)
