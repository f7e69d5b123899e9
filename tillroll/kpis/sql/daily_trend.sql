-- Revenue, orders and the average order per day.
-- uses: sales
SELECT order_date, order_year, order_month, day(order_date)::INT AS order_day,
       sum(cents) / 100 AS daily_revenue, count(*) AS daily_orders,
       (2 * sum(cents) + count(*)) // (2 * count(*)) / 100 AS avg_daily_order_value
FROM sales GROUP BY ALL ORDER BY order_date
