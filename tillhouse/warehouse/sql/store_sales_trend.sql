WITH store_days AS (
    SELECT store_id, dt, coalesce(sum(units_sold), 0)::BIGINT AS units,
        coalesce(sum(revenue::DECIMAL(18, 2)), 0) AS revenue
    FROM warehouse_kpis
    GROUP BY ALL
)
SELECT d.store_id, d.dt, d.units AS units_sold, d.revenue::DOUBLE AS revenue,
    d.units - b.units AS units_change, (d.revenue - b.revenue)::DOUBLE AS revenue_change
FROM store_days d
LEFT JOIN store_days b ON b.store_id IS NOT DISTINCT FROM d.store_id AND b.dt = d.dt - 1
