WITH checks AS (
    SELECT dt, 'sale_in_range' AS rule,
        CASE WHEN regular_price IS NOT NULL
            THEN sale_price BETWEEN 0 AND regular_price END AS passed
    FROM product_snapshots
    UNION ALL
    SELECT dt, 'discount_in_range', discount_pct BETWEEN 0 AND 100 FROM product_snapshots
    UNION ALL
    SELECT dt, 'flag_matches', on_sale = (sale_price < regular_price) FROM product_snapshots
    UNION ALL
    SELECT dt, 'discount_matches',
        CASE
            WHEN regular_price IS NULL OR sale_price IS NULL THEN NULL
            WHEN regular_price > 0
                THEN abs(discount_pct - (regular_price - sale_price) / regular_price * 100) <= 0.01
            ELSE abs(discount_pct) <= 0.01
        END
    FROM product_snapshots
)
SELECT dt, rule, count(passed) AS checked, count(*) FILTER (NOT passed) AS failed,
    failed = 0 AS success
FROM checks
GROUP BY dt, rule
