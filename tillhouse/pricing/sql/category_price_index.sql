WITH {{snapshot_dates}},
{{sku_categories}},
prices AS (
    SELECT sku, dt, max(sale_price) AS price
    FROM product_snapshots
    WHERE sale_price > 0
    GROUP BY ALL
),
sku_days AS (
    SELECT *, unnest((SELECT list(d) FROM snapshot_dates d), recursive := true) FROM sku_categories
),
links AS (
    SELECT category, d.dt, count(n.price / o.price) AS matched_skus,
        coalesce(geomean(n.price / o.price), 1) AS price_link
    FROM sku_days d
    LEFT JOIN prices n ON n.sku = d.sku AND n.dt = d.dt
    LEFT JOIN prices o ON o.sku = d.sku AND o.dt = d.previous_dt
    GROUP BY category, d.dt
)
SELECT *, 100 * product(price_link) OVER (PARTITION BY category ORDER BY dt) AS price_index
FROM links
