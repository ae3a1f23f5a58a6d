WITH checks AS (
    SELECT dt, ingested_at, 'units_positive' AS rule, units_sold > 0 AS passed FROM staged_kpis
    UNION ALL
    SELECT dt, ingested_at, 'revenue_not_negative', revenue >= 0 FROM staged_kpis
    UNION ALL
    SELECT dt, ingested_at, 'stock_out_flag', stock_out_rate IN (0, 1) FROM staged_kpis
    UNION ALL
    SELECT dt, ingested_at, 'reserved_within_stock', stock_reserved <= stock_on_hand
    FROM staged_kpis
    UNION ALL
    SELECT dt, ingested_at, 'unique_grain',
        count(*) OVER (PARTITION BY dt, ingested_at, sku, store_id) = 1
    FROM staged_kpis
),
counts AS (
    SELECT dt, ingested_at, rule, count(passed) AS checked, count(*) FILTER (NOT passed) AS failed
    FROM checks
    GROUP BY ALL
)
SELECT *, failed = 0 AS success, sum(failed) OVER (PARTITION BY dt, ingested_at) = 0 AS released
FROM counts
