SELECT * REPLACE (units_sold::BIGINT AS units_sold)
FROM warehouse_kpis ANTI JOIN staged_kpis USING (dt)
UNION ALL
SELECT * EXCLUDE (file_name, row_no), file_name
FROM staged_kpis
QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY dt)
