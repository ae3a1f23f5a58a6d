WITH {{positions}}
SELECT * EXCLUDE (available),
    CASE
        WHEN available IS NULL THEN 'missing_value'
        WHEN stock_on_hand < 0 OR stock_reserved < 0 THEN 'negative_stock'
        WHEN stock_reserved > stock_on_hand THEN 'over_reserved'
    END AS reject_reason
FROM positions
