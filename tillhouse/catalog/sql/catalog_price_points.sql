SELECT row_number() OVER (ORDER BY sku, sale_price NULLS FIRST) - 1 AS pair_no, sku, sale_price,
    min(dt) AS first_dt, max(dt) AS last_dt, count(DISTINCT dt) AS snapshots
FROM product_snapshots
WHERE sku IS NOT NULL
GROUP BY sku, sale_price
