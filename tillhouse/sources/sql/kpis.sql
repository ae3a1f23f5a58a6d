-- The rows of matched as rows of the KPI table.
kpis AS (
    SELECT dt, sku, name AS product_name, category, store_id, units_sold, revenue, avg_unit_price,
        regular_price, sale_price, discount_pct,
        CASE WHEN revenue > 0
            THEN (revenue - regular_price::DECIMAL(18, 2) * units_sold) / revenue * 100
            ELSE 0 END AS margin_pct,
        stock_on_hand, stock_reserved,
        if(units_sold > stock_on_hand, 1, 0)::DOUBLE AS stock_out_rate
    FROM matched
)
