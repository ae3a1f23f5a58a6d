WITH {{positions}},
{{sales}},
pairs AS (
    SELECT sku, store_id,
        count(DISTINCT dt) FILTER (stock_on_hand > 0) AS stocked_days,
        count(DISTINCT dt) FILTER (stock_on_hand <= 0) AS out_days,
        coalesce(sum(quantity) FILTER (stock_on_hand > 0), 0)::BIGINT AS stocked_units,
        coalesce(sum(quantity) FILTER (stock_on_hand <= 0), 0)::BIGINT AS out_units,
        sum(total) FILTER (stock_on_hand > 0) AS taken
    FROM positions
    LEFT JOIN (FROM sales WHERE quantity > 0 AND total IS NOT NULL) USING (dt, sku, store_id)
    GROUP BY sku, store_id
)
SELECT * EXCLUDE (taken),
    greatest((stocked_units * out_days - out_units * stocked_days) / stocked_days, 0) AS lost_units,
    if(stocked_units = 0, 0, lost_units * taken / stocked_units) AS lost_revenue
FROM pairs
WHERE stocked_days > 0 AND out_days > 0
