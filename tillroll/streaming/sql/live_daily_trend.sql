-- The live sales per order date.
-- uses: live_sales
SELECT order_date, sum(cents) / 100 AS daily_revenue, count(*) AS daily_orders,
       (2 * sum(cents) + count(*)) // (2 * count(*)) / 100 AS avg_daily_order_value
FROM live_sales GROUP BY order_date
