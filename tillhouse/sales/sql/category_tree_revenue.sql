WITH {{sales}},
{{line_documents}},
{{typed_products}},
paths AS (
    SELECT sku, category_path[:coalesce(list_position(category_path, NULL) - 1, -1)] AS path
    FROM typed
    WHERE sku IS NOT NULL AND dt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY dt DESC, file_path DESC, line_no DESC) = 1
),
placed AS (
    SELECT sales.*, if(len(path) > 0, path, ['(none)']) AS steps
    FROM sales
    LEFT JOIN paths USING (sku)
)
SELECT depth::INT AS depth, array_to_string(steps[:depth], ' > ') AS node_path,
    count(DISTINCT sku) AS sku_count, sum(quantity)::BIGINT AS units_sold,
    coalesce(sum(total), 0)::DOUBLE AS revenue
FROM (SELECT *, generate_subscripts(steps, 1) AS depth FROM placed)
GROUP BY ALL
