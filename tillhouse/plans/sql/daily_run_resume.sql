WITH {{line_documents}},
{{typed_products}},
{{curated_products}},
{{sales}},
{{daily_sales}},
{{positions}},
catalog AS (
    FROM curated WHERE dt IS NOT NULL
    UNION ALL
    SELECT * EXCLUDE (ingested_at) FROM product_snapshots ANTI JOIN curated USING (dt)
),
{{matched_as_of}},
{{kpis}}
FROM kpis
UNION ALL
SELECT * EXCLUDE (ingested_at, source_file)
FROM warehouse_kpis
ANTI JOIN kpis USING (dt, sku, store_id)
