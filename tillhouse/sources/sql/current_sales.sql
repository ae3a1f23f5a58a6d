-- The last delivery of each transaction, with its prices as exact cents.
sales AS (
    SELECT *, total_price::DECIMAL(18, 2) AS total, unit_price::DECIMAL(18, 2) AS unit
    FROM store_transactions
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
)
