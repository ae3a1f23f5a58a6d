WITH {{sales}},
{{sku_categories}},
sold AS (
    SELECT store_id, category, sku, sum(quantity)::BIGINT AS units,
        coalesce(sum(total), 0) AS amount
    FROM sales
    LEFT JOIN sku_categories USING (sku)
    GROUP BY ALL
)
SELECT store_id, category,
    (row_number() OVER (shelf ORDER BY amount DESC, sku))::INT AS revenue_rank,
    sku, units AS units_sold, amount::DOUBLE AS revenue,
    amount / nullif(sum(amount) OVER shelf, 0) AS revenue_share
FROM sold
WINDOW shelf AS (PARTITION BY store_id, category)
QUALIFY revenue_rank <= 3
