-- Every transaction row, with its prices as exact cents.
sales AS (
    SELECT *, total_price::DECIMAL(18, 2) AS total, unit_price::DECIMAL(18, 2) AS unit
    FROM store_transactions
)
