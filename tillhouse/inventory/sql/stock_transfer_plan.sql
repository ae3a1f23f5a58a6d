WITH {{positions}},
stock AS (
    SELECT sku, store_id, greatest(available, 0) AS units
    FROM positions
    WHERE dt = (SELECT max(dt) FROM positions) AND available IS NOT NULL
),
needs AS (
    SELECT sku, store_id, 10 - units AS size,
        sum(10 - units) OVER (PARTITION BY sku ORDER BY units, store_id) AS upto
    FROM stock
    WHERE units < 10
),
offers AS (
    SELECT sku, store_id, units - 20 AS size,
        sum(units - 20) OVER (PARTITION BY sku ORDER BY units DESC, store_id) AS upto
    FROM stock
    WHERE units > 20
)
SELECT sku, o.store_id AS from_store_id, n.store_id AS to_store_id,
    (least(n.upto, o.upto) - greatest(n.upto - n.size, o.upto - o.size))::BIGINT AS units
FROM needs n
JOIN offers o USING (sku)
WHERE units > 0
