WITH {{current_sales}}
SELECT * EXCLUDE (total, unit),
    CASE
        WHEN unit_price IS NULL OR total_price IS NULL OR ts IS NULL THEN 'missing_value'
        WHEN quantity = 0 THEN 'zero_quantity'
        WHEN unit_price < 0 THEN 'negative_price'
        WHEN total <> unit * quantity THEN 'wrong_total'
    END AS reject_reason
FROM sales
