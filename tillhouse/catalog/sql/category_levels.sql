WITH {{line_documents}},
{{typed_products}}
SELECT dt, sku, (place - 1)::INT AS level, category_path[place] AS category,
    CASE WHEN place > 1 THEN category_path[place - 1] END AS parent
FROM (SELECT *, generate_subscripts(category_path, 1) AS place FROM typed)
