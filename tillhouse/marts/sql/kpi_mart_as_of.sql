WITH {{sales}},
{{daily_sales}},
{{positions}},
catalog AS (FROM product_snapshots),
{{matched_as_of}},
{{kpis}}
FROM kpis
