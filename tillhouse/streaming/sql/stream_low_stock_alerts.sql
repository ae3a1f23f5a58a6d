WITH counts AS (
    SELECT DISTINCT sku, store_id, dt, ingested_at,
        stock_on_hand::BIGINT - stock_reserved AS available
    FROM store_inventory
    WHERE available IS NOT NULL
),
accepted AS (
    FROM counts c
    WHERE NOT EXISTS (
        FROM counts e
        WHERE e.sku = c.sku AND e.store_id = c.store_id
            AND e.ingested_at < c.ingested_at AND e.dt > c.dt
    )
)
SELECT sku, store_id, dt, ingested_at, if(available < 10, 'low', 'recovered') AS alert, available
FROM accepted
QUALIFY (available < 10)
    <> lag(available < 10, 1, false) OVER (PARTITION BY sku, store_id ORDER BY ingested_at, dt)
