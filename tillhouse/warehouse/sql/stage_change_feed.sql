WITH new_side AS (
    SELECT dt, sku, store_id, max(units_sold)::BIGINT AS units,
        max(revenue::DECIMAL(18, 2))::DOUBLE AS revenue
    FROM (FROM staged_kpis QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY dt))
    GROUP BY ALL
),
old_side AS (
    SELECT dt, sku, store_id, max(units_sold)::BIGINT AS units,
        max(revenue::DECIMAL(18, 2))::DOUBLE AS revenue
    FROM warehouse_kpis
    WHERE dt IN (SELECT dt FROM staged_kpis)
    GROUP BY ALL
)
SELECT coalesce(n.dt, o.dt) AS dt, coalesce(n.sku, o.sku) AS sku,
    coalesce(n.store_id, o.store_id) AS store_id,
    CASE
        WHEN o.dt IS NULL THEN 'insert'
        WHEN n.dt IS NULL THEN 'delete'
        WHEN n.units IS DISTINCT FROM o.units OR n.revenue IS DISTINCT FROM o.revenue THEN 'update'
    END AS change_type,
    o.units AS old_units, n.units AS new_units, o.revenue AS old_revenue, n.revenue AS new_revenue
FROM new_side n
FULL JOIN old_side o
    ON n.dt = o.dt
    AND n.sku IS NOT DISTINCT FROM o.sku
    AND n.store_id IS NOT DISTINCT FROM o.store_id
WHERE change_type IS NOT NULL
