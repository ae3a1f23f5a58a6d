-- daily_sales beside every row of catalog for the SKU and every count of the day.
matched AS (
    SELECT s.*, c.name, c.category, c.regular_price, c.sale_price, c.discount_pct,
        i.stock_on_hand, i.stock_reserved
    FROM daily_sales s
    LEFT JOIN store_inventory i USING (dt, sku, store_id)
    LEFT JOIN catalog c ON c.sku = s.sku
)
