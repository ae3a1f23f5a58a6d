WITH {{positions}},
{{current_sales}},
{{daily_sales}},
balanced AS (
    SELECT p.sku, p.store_id, coalesce(s.units_sold, 0) AS sold,
        n.stock_on_hand::BIGINT - p.stock_on_hand AS moved, moved + sold AS residual
    FROM positions p
    LEFT JOIN daily_sales s USING (dt, sku, store_id)
    JOIN positions n ON n.sku = p.sku AND n.store_id = p.store_id AND n.dt = p.dt + 1
    WHERE moved IS NOT NULL
)
SELECT sku, store_id, count(*) AS days_balanced, sum(sold)::BIGINT AS units_sold,
    sum(if(residual > 0, residual, 0))::BIGINT AS units_received,
    sum(if(residual < 0, -residual, 0))::BIGINT AS units_lost, sum(moved)::BIGINT AS stock_change
FROM balanced
GROUP BY ALL
