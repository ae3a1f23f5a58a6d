SELECT * REPLACE (units_sold::BIGINT AS units_sold)
FROM warehouse_kpis
UNION ALL
SELECT * EXCLUDE (file_name, row_no), file_name
FROM staged_kpis
WHERE file_name NOT IN (SELECT source_file FROM warehouse_kpis)
