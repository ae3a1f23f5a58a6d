WITH {{sales}},
store_days AS (
    SELECT store_id, dt, (coalesce(sum(total), 0) * 100)::DOUBLE AS cents FROM sales GROUP BY ALL
),
centred AS (
    SELECT *, median(cents) OVER (PARTITION BY store_id, isodow(dt)) AS usual FROM store_days
),
scaled AS (
    SELECT *, median(abs(cents - usual)) OVER (PARTITION BY store_id, isodow(dt)) AS deviation
    FROM centred
)
SELECT store_id, dt, cents / 100 AS revenue, usual / 100 AS usual_revenue,
    deviation / 100 AS spread, (cents - usual) / nullif(deviation, 0) AS score,
    CASE WHEN score > 6 THEN 'high' WHEN score < -6 THEN 'low' ELSE 'none' END AS anomaly
FROM scaled
