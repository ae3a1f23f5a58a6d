WITH {{positions}}
SELECT dt, store_id, count(*) AS sku_count, count(*) - count(available) AS unknown_count,
    count(*) FILTER (available < 10) AS low_count,
    coalesce(sum(available), 0)::BIGINT AS available_units, low_count / sku_count AS low_share
FROM positions
GROUP BY dt, store_id
