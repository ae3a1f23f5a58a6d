WITH {{positions}},
grid AS (
    SELECT (SELECT max(dt) FROM positions) - unnest(range(30))::INT AS dt, *
    FROM (SELECT DISTINCT sku, store_id FROM positions)
)
SELECT g.*, stock_on_hand, stock_reserved, p.dt AS counted_dt
FROM grid g
ASOF LEFT JOIN (FROM positions WHERE stock_on_hand IS NOT NULL) p
    ON p.sku = g.sku AND p.store_id = g.store_id AND g.dt >= p.dt
