-- daily_sales beside the row of catalog in force and the day's position.
matched AS (
    SELECT s.*, c.name, c.category, c.regular_price, c.sale_price, c.discount_pct,
        p.stock_on_hand, p.stock_reserved
    FROM daily_sales s
    LEFT JOIN positions p USING (dt, sku, store_id)
    LEFT JOIN catalog c ON c.sku = s.sku AND c.dt <= s.dt
    QUALIFY row_number() OVER (
        PARTITION BY s.dt, s.sku, s.store_id
        ORDER BY c.dt DESC, c.sale_price DESC NULLS LAST, c.regular_price DESC NULLS LAST,
            c.discount_pct DESC NULLS LAST, c.name DESC NULLS LAST, c.category DESC NULLS LAST
    ) = 1
)
