WITH sales AS (
    FROM (WITH {{current_sales}} FROM sales)
    WHERE ts IS NOT NULL AND quantity <> 0 AND unit_price >= 0 AND total = unit * quantity
),
{{daily_sales}},
positions AS (
    FROM (WITH {{positions}} FROM positions)
    WHERE stock_reserved BETWEEN 0 AND stock_on_hand
),
catalog AS (FROM product_snapshots),
{{matched_as_of}},
{{kpis}}
FROM kpis
