WITH {{snapshot_dates}},
{{product_states}},
later AS (FROM product_states JOIN snapshot_dates USING (dt) WHERE previous_dt IS NOT NULL),
earlier AS (
    SELECT s.* EXCLUDE (dt), d.* FROM product_states s JOIN snapshot_dates d ON d.previous_dt = s.dt
)
SELECT dt, sku, previous_dt,
    CASE
        WHEN o.sku IS NULL THEN 'added'
        WHEN n.sku IS NULL THEN 'removed'
        WHEN n.sale_price IS DISTINCT FROM o.sale_price
            OR n.regular_price IS DISTINCT FROM o.regular_price THEN 'repriced'
        WHEN n.category IS DISTINCT FROM o.category THEN 'moved'
        WHEN n.name IS DISTINCT FROM o.name THEN 'renamed'
    END AS change_type,
    o.sale_price AS old_sale_price, n.sale_price AS new_sale_price
FROM later n
FULL JOIN earlier o USING (dt, sku, previous_dt)
WHERE change_type IS NOT NULL
