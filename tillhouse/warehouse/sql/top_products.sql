WITH skus AS (
    SELECT sku, first(product_name ORDER BY dt DESC, product_name DESC NULLS LAST) AS product_name,
        coalesce(sum(units_sold), 0)::BIGINT AS units_sold,
        coalesce(sum(revenue::DECIMAL(18, 2)), 0)::DOUBLE AS revenue
    FROM warehouse_kpis
    WHERE sku IS NOT NULL
    GROUP BY sku
)
SELECT (row_number() OVER (ORDER BY revenue DESC, sku))::INT AS revenue_rank, *
FROM skus
QUALIFY revenue_rank <= 10
