-- Columns and rows of each published KPI.
-- uses: total_revenue, monthly_revenue, revenue_by_state, revenue_by_category, top_customers
-- uses: top_products, units_by_category, average_order_value, customer_spend
-- uses: customers_without_orders, products_never_sold, monthly_growth, daily_trend
SELECT * FROM (VALUES
    ('kpi_total_revenue', 1, 2, (SELECT count(*) FROM total_revenue)),
    ('kpi_monthly_revenue', 2, 4, (SELECT count(*) FROM monthly_revenue)),
    ('kpi_revenue_by_state', 3, 4, (SELECT count(*) FROM revenue_by_state)),
    ('kpi_revenue_by_category', 4, 4, (SELECT count(*) FROM revenue_by_category)),
    ('kpi_top_customers', 5, 6, (SELECT count(*) FROM top_customers)),
    ('kpi_top_products', 6, 6, (SELECT count(*) FROM top_products)),
    ('kpi_units_by_category', 7, 3, (SELECT count(*) FROM units_by_category)),
    ('kpi_average_order_value', 8, 3, (SELECT count(*) FROM average_order_value)),
    ('kpi_customer_spend', 9, 3, (SELECT count(*) FROM customer_spend)),
    ('kpi_customers_without_orders', 10, 4, (SELECT count(*) FROM customers_without_orders)),
    ('kpi_products_never_sold', 11, 4, (SELECT count(*) FROM products_never_sold)),
    ('kpi_monthly_growth', 12, 5, (SELECT count(*) FROM monthly_growth)),
    ('kpi_daily_trend', 13, 7, (SELECT count(*) FROM daily_trend))
) AS sizes (kpi_name, kpi_no, column_count, row_count)
