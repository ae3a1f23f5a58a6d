WITH {{sales}},
store_hours AS (
    SELECT store_id, isodow(ts AT TIME ZONE 'UTC')::INT AS day_of_week,
        hour(ts AT TIME ZONE 'UTC')::INT AS hour_of_day, count(*) AS transaction_rows,
        sum(quantity)::BIGINT AS units_sold, coalesce(sum(total), 0)::DOUBLE AS revenue
    FROM sales
    WHERE ts IS NOT NULL
    GROUP BY ALL
)
SELECT *, transaction_rows / sum(transaction_rows) OVER (PARTITION BY store_id) AS store_share,
    row_number() OVER (
        PARTITION BY store_id, day_of_week ORDER BY transaction_rows DESC, hour_of_day
    ) = 1 AS is_peak
FROM store_hours
