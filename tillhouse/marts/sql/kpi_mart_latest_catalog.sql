WITH {{sales}},
{{daily_sales}},
{{positions}},
-- Each SKU's newest rows, as if they had always been in force.
catalog AS (
    SELECT * REPLACE ('-infinity'::DATE AS dt)
    FROM (FROM product_snapshots QUALIFY dt = max(dt) OVER (PARTITION BY sku))
),
{{matched_as_of}},
{{kpis}}
FROM kpis
