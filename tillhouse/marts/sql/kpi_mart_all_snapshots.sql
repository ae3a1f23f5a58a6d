WITH {{sales}},
{{daily_sales}},
catalog AS (FROM product_snapshots),
{{matched_to_all}},
{{kpis}}
FROM kpis
