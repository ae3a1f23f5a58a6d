WITH {{sales}},
marked AS (
    SELECT dt, coalesce(total, 0) AS amount,
        row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1 AS is_final
    FROM sales
)
SELECT dt, count(*) AS delivered_rows, count(*) FILTER (is_final) AS final_rows,
    sum(amount)::DOUBLE AS delivered_revenue, sum(if(is_final, amount, 0))::DOUBLE AS final_revenue,
    sum(if(is_final, 0, amount))::DOUBLE AS overstated_revenue
FROM marked
GROUP BY dt
