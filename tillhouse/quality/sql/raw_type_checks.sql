WITH {{line_documents}},
{{typed_products}},
checks AS (
    SELECT file_path, 'json_object' AS rule, doc IS NOT NULL AS passed FROM typed
    UNION ALL
    SELECT file_path, 'sku_not_null', (doc ->> '$.sku') IS NOT NULL FROM typed WHERE doc IS NOT NULL
    UNION ALL
    SELECT file_path, 'sku_bigint', sku IS NOT NULL FROM typed WHERE (doc ->> '$.sku') IS NOT NULL
    UNION ALL
    SELECT file_path, 'regular_price_double', regular_price IS NOT NULL
    FROM typed WHERE (doc ->> '$.regularPrice') IS NOT NULL
    UNION ALL
    SELECT file_path, 'sale_price_double', sale_price IS NOT NULL
    FROM typed WHERE (doc ->> '$.salePrice') IS NOT NULL
    UNION ALL
    SELECT DISTINCT file_path,
        unnest([
            'json_object', 'sku_not_null', 'sku_bigint', 'regular_price_double', 'sale_price_double'
        ]),
        NULL
    FROM catalog_lines WHERE ends_with(file_path, '.jsonl')
)
SELECT file_path, rule, count(passed) AS checked, count(*) FILTER (NOT passed) AS failed,
    failed = 0 AS success
FROM checks
GROUP BY file_path, rule
