-- Revenue, orders and the average order of each day in each saved selection.
-- uses: sliced_sales
SELECT slicer_id, order_date, sum(cents) / 100 AS daily_revenue, count(*) AS daily_orders,
       (2 * sum(cents) + count(*)) // (2 * count(*)) / 100 AS avg_daily_order_value
FROM sliced_sales GROUP BY slicer_id, order_date
