-- Night after night, a key ends up with its newest export; of equal ones, the last to arrive.
WITH arrived AS (
    SELECT *, timezone('UTC', max(ingested_at) OVER (PARTITION BY file_name))::DATE AS loaded_on
    FROM staged_kpis s
    WHERE NOT EXISTS (FROM warehouse_kpis w WHERE w.source_file = s.file_name)
), winners AS (
    FROM arrived a
    WHERE NOT EXISTS (
        FROM warehouse_kpis w
        WHERE w.dt = a.dt
            AND w.sku IS NOT DISTINCT FROM a.sku
            AND w.store_id IS NOT DISTINCT FROM a.store_id
            AND w.ingested_at > a.ingested_at
    )
    QUALIFY row_number() OVER (
        PARTITION BY dt, sku, store_id
        ORDER BY ingested_at DESC, loaded_on DESC, file_name DESC, row_no DESC
    ) = 1
)
SELECT *, NULL::DATE AS loaded_on
FROM warehouse_kpis w
WHERE NOT EXISTS (
    FROM winners s
    WHERE s.dt = w.dt
        AND s.sku IS NOT DISTINCT FROM w.sku
        AND s.store_id IS NOT DISTINCT FROM w.store_id
)
UNION ALL
SELECT * EXCLUDE (file_name, row_no, loaded_on), file_name, loaded_on FROM winners
