SELECT dt, category, count(DISTINCT sku) AS sku_count, avg(on_sale::INT) AS on_sale_share,
    avg(discount_pct) AS avg_discount_pct
FROM product_snapshots
GROUP BY ALL
