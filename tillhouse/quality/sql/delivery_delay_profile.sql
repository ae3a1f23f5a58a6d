SELECT store_id, count(*) AS transaction_rows, count(*) - count(ts) AS untimed_rows,
    count(*) FILTER (ingested_at < ts) AS early_rows,
    count(*) FILTER (ingested_at > ts + INTERVAL 1 HOUR) AS rows_after_1h,
    count(*) FILTER (ingested_at > ts + INTERVAL 24 HOUR) AS rows_after_24h,
    count(*) FILTER (ingested_at > ts + INTERVAL 72 HOUR) AS rows_after_72h,
    max(epoch_us(ingested_at) - epoch_us(ts)) / 3.6e9 AS max_delay_hours
FROM store_transactions
GROUP BY store_id
