-- The snapshot dates, each with the one before it.
snapshot_dates AS (
    SELECT dt, lag(dt) OVER (ORDER BY dt) AS previous_dt
    FROM (SELECT DISTINCT dt FROM product_snapshots)
)
