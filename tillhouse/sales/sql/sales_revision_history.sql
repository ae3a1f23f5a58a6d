-- Every night's state is computed from scratch and compared with that of the night before.
WITH arrivals AS (
    SELECT *, timezone('UTC', ingested_at)::DATE AS arrived FROM store_transactions
), nights AS (
    SELECT DISTINCT arrived AS known_from FROM arrivals
), known AS (
    FROM nights JOIN arrivals ON arrived <= known_from
    QUALIFY row_number() OVER (PARTITION BY known_from, transaction_id ORDER BY ingested_at DESC) = 1
), states AS (
    SELECT dt, store_id, known_from, count(transaction_id) AS transactions,
        coalesce(sum(quantity), 0)::BIGINT AS units_sold,
        coalesce(sum(total_price::DECIMAL(18, 2)), 0) AS total
    FROM (SELECT DISTINCT dt, store_id, known_from FROM arrivals, nights)
    LEFT JOIN known USING (dt, store_id, known_from)
    GROUP BY ALL
), changed AS (
    SELECT *, total - lag(total, 1, 0) OVER by_night AS change
    FROM states
    WINDOW by_night AS (PARTITION BY dt, store_id ORDER BY known_from)
    QUALIFY change <> 0
        OR transactions <> lag(transactions, 1, 0) OVER by_night
        OR units_sold <> lag(units_sold, 1, 0) OVER by_night
)
SELECT dt, store_id, known_from, lead(known_from) OVER in_order AS known_to,
    row_number() OVER in_order::INT AS revision, transactions, units_sold,
    total::DOUBLE AS revenue, change::DOUBLE AS revenue_change
FROM changed
WINDOW in_order AS (PARTITION BY dt, store_id ORDER BY known_from)
