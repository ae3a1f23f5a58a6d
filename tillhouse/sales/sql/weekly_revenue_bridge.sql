WITH {{sales}},
later AS (
    SELECT store_id, sku, date_trunc('week', dt)::DATE AS week_start, sum(quantity) AS q1,
        (sum(total) * 100)::HUGEINT AS r1
    FROM sales
    WHERE quantity > 0 AND total_price > 0
    GROUP BY ALL
),
earlier AS (SELECT store_id, sku, week_start + 7 AS week_start, q1 AS q0, r1 AS r0 FROM later),
compared AS (
    SELECT *, abs(q1 - q0) * r0 AS moved,
        sign(q1 - q0) * (moved // q0 + (moved % q0 * 2 >= q0)::INT) AS v
    FROM later
    FULL JOIN earlier USING (store_id, sku, week_start)
)
SELECT store_id, week_start, sum(r0) / 100 AS previous_revenue, sum(r1) / 100 AS revenue,
    coalesce(sum(r1 - r0 - v), 0) / 100 AS price_effect, coalesce(sum(v), 0) / 100 AS volume_effect,
    coalesce(sum(r1) FILTER (q0 IS NULL), 0) / 100 AS new_effect,
    coalesce(sum(-r0) FILTER (q1 IS NULL), 0) / 100 AS lost_effect
FROM compared
GROUP BY store_id, week_start
HAVING count(q0) > 0 AND count(q1) > 0
