WITH {{sku_categories}},
tickets AS (
    SELECT category, date_trunc('week', dt)::DATE AS week_start, count(*) AS n,
        list(total_price ORDER BY total_price) AS totals
    FROM store_transactions
    LEFT JOIN sku_categories USING (sku)
    WHERE total_price > 0
    GROUP BY ALL
)
SELECT category, week_start, n AS transaction_rows, totals[(50 * n + 99) // 100] AS p50,
    totals[(90 * n + 99) // 100] AS p90, totals[(99 * n + 99) // 100] AS p99
FROM tickets
