WITH {{sales}},
{{daily_sales}},
{{positions}}
SELECT dt, sku, store_id,
    CASE WHEN s.sku IS NULL THEN 'stock_only' WHEN p.sku IS NULL THEN 'sales_only' ELSE 'both' END
        AS presence,
    coalesce(s.units_sold, 0) AS units_sold, coalesce(s.revenue, 0) AS revenue,
    stock_on_hand, available,
    CASE WHEN stock_on_hand > 0 THEN coalesce(s.units_sold, 0) / stock_on_hand END AS sell_through
FROM daily_sales s
FULL JOIN positions p USING (dt, sku, store_id)
