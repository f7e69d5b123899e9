-- The key figure of each KPI.
-- uses: average_order_value, customer_spend, units_by_category, monthly_revenue
-- uses: revenue_by_state, daily_trend, customers_without_orders, products_never_sold
SELECT totals.total_revenue, totals.average_order_value,
       (SELECT avg_customer_spend FROM customer_spend) AS avg_customer_spend,
       (SELECT category FROM units_by_category
        ORDER BY total_units_sold DESC, category NULLS LAST LIMIT 1) AS top_category,
       (SELECT count(*) FROM monthly_revenue) AS month_count,
       (SELECT count(*) FROM revenue_by_state) AS state_count,
       (SELECT count(*) FROM units_by_category) AS category_count,
       (SELECT count(*) FROM daily_trend) AS day_count,
       (SELECT count(*) FROM customers_without_orders) AS customers_without_orders,
       (SELECT count(*) FROM products_never_sold) AS products_never_sold
FROM average_order_value AS totals
