WITH {{sales}}
SELECT store_id, date_trunc('hour', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
    count(*) AS transaction_rows, sum(quantity)::BIGINT AS units_sold,
    coalesce(sum(total), 0)::DOUBLE AS revenue
FROM sales
WHERE ingested_at <= ts + INTERVAL 24 HOUR
GROUP BY ALL
