WITH RECURSIVE {{pulls}},
attempts AS (
    SELECT *, row_number() OVER (PARTITION BY feed_id, dt ORDER BY attempt) AS step
    FROM pulls
    WHERE products_kept > 0
),
landed AS (
    SELECT DISTINCT feed_id, dt, 0::BIGINT AS step, NULL::INT AS landed_attempt,
        0::BIGINT AS products, false AS is_partial, 0::BIGINT AS refused_attempts
    FROM pulls
    UNION ALL
    SELECT feed_id, dt, step + 1,
        if(refused, landed_attempt, attempt),
        if(refused, products, products_kept),
        if(refused, is_partial, stop_reason = 'http_error'),
        refused_attempts + refused::INT
    FROM (
        SELECT l.*, a.attempt, a.products_kept, a.stop_reason,
            a.stop_reason = 'http_error' AND a.products_kept < l.products AS refused
        FROM landed l
        JOIN attempts a ON a.feed_id = l.feed_id AND a.dt = l.dt AND a.step = l.step + 1
    )
)
SELECT * EXCLUDE (step) FROM landed QUALIFY step = max(step) OVER (PARTITION BY feed_id, dt)
