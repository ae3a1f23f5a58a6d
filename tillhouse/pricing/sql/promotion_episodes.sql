WITH {{price_observations}},
runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY sku ORDER BY dt)
            - row_number() OVER (PARTITION BY sku, promoted ORDER BY dt) AS run
    FROM observations
),
episodes AS (
    SELECT sku, min(dt) AS start_dt, max(dt) AS end_dt, count(*) AS snapshots,
        min(sale_price) AS lowest_price,
        max((regular_price - sale_price) / regular_price * 100) AS max_discount_pct
    FROM runs
    WHERE promoted
    GROUP BY sku, run
)
SELECT *,
    (
        SELECT min(sale_price) FROM observations o
        WHERE o.sku = e.sku AND o.dt BETWEEN start_dt - 30 AND start_dt - 1
    ) AS prior_lowest_price,
    NOT EXISTS (FROM observations o WHERE o.sku = e.sku AND o.dt > end_dt) AS is_open
FROM episodes e
