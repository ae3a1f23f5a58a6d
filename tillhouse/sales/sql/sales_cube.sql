WITH {{sales}},
{{sku_categories}}
SELECT grouping(week_start, store_id, category)::INT AS rollup_level, week_start, store_id,
    category, sum(quantity)::BIGINT AS units_sold, coalesce(sum(total), 0)::DOUBLE AS revenue,
    count(DISTINCT sku) AS sku_count
FROM (SELECT *, date_trunc('week', dt)::DATE AS week_start FROM sales)
LEFT JOIN sku_categories USING (sku)
GROUP BY CUBE (week_start, store_id, category)
HAVING count(*) > 0
