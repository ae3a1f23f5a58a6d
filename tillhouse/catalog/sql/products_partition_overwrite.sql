WITH {{line_documents}},
{{typed_products}},
{{curated_products}}
FROM curated WHERE dt IS NOT NULL
UNION ALL
SELECT * EXCLUDE (ingested_at) FROM product_snapshots ANTI JOIN curated USING (dt)
