SELECT * REPLACE (units_sold::BIGINT AS units_sold)
FROM warehouse_kpis w
WHERE NOT EXISTS (
    FROM staged_kpis s
    WHERE s.dt = w.dt
        AND s.sku IS NOT DISTINCT FROM w.sku
        AND s.store_id IS NOT DISTINCT FROM w.store_id
)
UNION ALL
SELECT * EXCLUDE (file_name, row_no), file_name
FROM staged_kpis
QUALIFY row_number() OVER (
    PARTITION BY dt, sku, store_id ORDER BY ingested_at DESC, file_name DESC, row_no DESC
) = 1
