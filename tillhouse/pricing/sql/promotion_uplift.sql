WITH {{price_observations}},
sku_days AS (
    SELECT sku, dt, promoted, coalesce(sum(quantity), 0) AS units
    FROM observations
    LEFT JOIN store_transactions USING (sku, dt)
    GROUP BY ALL
)
SELECT sku, count(*) FILTER (promoted) AS promo_days, count(*) FILTER (NOT promoted) AS normal_days,
    avg(units) FILTER (promoted) AS promo_daily_units,
    avg(units) FILTER (NOT promoted) AS normal_daily_units,
    CASE WHEN normal_daily_units > 0 THEN promo_daily_units / normal_daily_units END AS lift
FROM sku_days
GROUP BY sku
HAVING promo_days > 0 AND normal_days > 0
