WITH {{pulls}},
{{landed_documents}},
{{typed_products}},
{{curated_products}},
{{sales}},
{{daily_sales}},
catalog AS (FROM curated),
{{matched_to_all}},
{{kpis}}
FROM kpis
