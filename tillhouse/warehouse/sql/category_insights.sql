SELECT category, coalesce(sum(units_sold), 0)::BIGINT AS units_sold, sum(amount)::DOUBLE AS revenue,
    count(DISTINCT sku) AS sku_count,
    sum(amount) / nullif(sum(sum(amount)) OVER (), 0) AS revenue_share,
    avg(stock_out_rate) AS avg_stock_out_rate
FROM (SELECT *, coalesce(revenue, 0)::DECIMAL(18, 2) AS amount FROM warehouse_kpis)
GROUP BY category
