WITH {{sales}},
{{daily_sales}},
{{sku_categories}},
members AS (SELECT *, row_number() OVER (ORDER BY sku) AS product_key FROM sku_categories)
SELECT strftime(dt, '%Y%m%d')::INT AS date_key, sku, store_id,
    coalesce(product_key, 0) AS product_key, date_trunc('week', dt)::DATE AS week_start, category,
    units_sold, coalesce(revenue, 0) AS revenue
FROM daily_sales
LEFT JOIN members USING (sku)
