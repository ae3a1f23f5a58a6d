WITH {{sales}},
{{daily_sales}},
catalog AS (FROM product_snapshots),
{{matched_to_all}},
plain AS (
    SELECT dt, count(*) AS sales_groups,
        coalesce(sum(revenue::DECIMAL(18, 2)), 0)::DOUBLE AS sales_revenue
    FROM daily_sales
    GROUP BY dt
),
inflated AS (
    SELECT dt, count(*) AS mart_rows,
        coalesce(sum(revenue::DECIMAL(18, 2)), 0)::DOUBLE AS mart_revenue
    FROM matched
    GROUP BY dt
)
SELECT *, mart_revenue / nullif(sales_revenue, 0) AS inflation FROM plain JOIN inflated USING (dt)
