WITH {{sales}},
{{daily_sales}},
{{positions}},
catalog AS (FROM product_snapshots),
{{matched_as_of}},
{{kpis}},
touched AS (
    SELECT dt
    FROM (SELECT dt, ingested_at FROM sales UNION ALL SELECT dt, ingested_at FROM store_inventory)
    WHERE epoch_us(ingested_at) >= (SELECT epoch_us(max(dt)) FROM sales)
)
SELECT *, dt IN (FROM touched) AS rebuilt FROM kpis
