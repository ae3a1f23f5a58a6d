WITH {{sales}},
marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY store_id ORDER BY ts) + INTERVAL 30 MINUTE AS opens
    FROM sales
    WHERE ingested_at <= ts + INTERVAL 72 HOUR
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY store_id ORDER BY ts) AS session_no
    FROM marked
)
SELECT store_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS transaction_rows,
    coalesce(sum(total), 0)::DOUBLE AS revenue
FROM numbered
GROUP BY store_id, session_no
