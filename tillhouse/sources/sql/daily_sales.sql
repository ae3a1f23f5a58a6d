-- The rows of sales per day, SKU and store.
daily_sales AS (
    SELECT dt, sku, store_id, sum(quantity)::BIGINT AS units_sold, sum(total)::DOUBLE AS revenue,
        avg(unit) AS avg_unit_price
    FROM sales
    GROUP BY ALL
)
