WITH {{snapshot_dates}},
skus AS (
    SELECT sku, min(dt) AS first_dt, max(dt) AS last_dt, count(DISTINCT dt) AS snapshots
    FROM product_snapshots
    WHERE sku IS NOT NULL
    GROUP BY sku
)
SELECT *,
    (SELECT count(*) FROM snapshot_dates WHERE dt BETWEEN first_dt AND last_dt) - snapshots
        AS missed_snapshots,
    last_dt = (SELECT max(dt) FROM snapshot_dates) AS is_current
FROM skus
