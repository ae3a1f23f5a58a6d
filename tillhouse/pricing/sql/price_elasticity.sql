WITH {{sku_categories}},
prices AS (
    SELECT sku, dt, max(sale_price) AS price
    FROM product_snapshots
    WHERE sale_price > 0
    GROUP BY ALL
),
demand AS (
    SELECT sku, dt, sum(quantity) AS units FROM store_transactions WHERE quantity > 0 GROUP BY ALL
),
centred AS (
    SELECT sku, ln(price) - avg(ln(price)) OVER own AS x, ln(units) - avg(ln(units)) OVER own AS y
    FROM prices
    JOIN demand USING (sku, dt)
    WINDOW own AS (PARTITION BY sku)
    QUALIFY count(DISTINCT price) OVER own > 1
)
SELECT category, count(DISTINCT sku) AS sku_count, count(*) AS observations,
    round(sum(x * y) / sum(x * x), 8) AS elasticity
FROM centred
JOIN sku_categories USING (sku)
GROUP BY category
