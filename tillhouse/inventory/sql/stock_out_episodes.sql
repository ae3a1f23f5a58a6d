WITH {{positions}},
outs AS (FROM positions WHERE stock_on_hand <= 0),
starts AS (
    FROM outs o ANTI JOIN outs b ON b.sku = o.sku AND b.store_id = o.store_id AND b.dt = o.dt - 1
),
ends AS (
    FROM outs o ANTI JOIN outs a ON a.sku = o.sku AND a.store_id = o.store_id AND a.dt = o.dt + 1
),
episodes AS (
    SELECT sku, store_id, s.dt AS start_dt, min(e.dt) AS end_dt
    FROM starts s
    JOIN ends e USING (sku, store_id)
    WHERE e.dt >= s.dt
    GROUP BY ALL
)
SELECT e.*, (end_dt - start_dt + 1)::INT AS days_out,
    CASE
        WHEN p.stock_on_hand > 0 THEN 'restocked'
        WHEN end_dt = (SELECT max(dt) FROM positions) THEN 'ongoing'
        ELSE 'unknown'
    END AS outcome
FROM episodes e
LEFT JOIN positions p ON p.sku = e.sku AND p.store_id = e.store_id AND p.dt = end_dt + 1
