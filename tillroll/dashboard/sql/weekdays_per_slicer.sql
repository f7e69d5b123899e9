-- Revenue and orders by day of the week in each saved selection.
-- uses: sliced_sales
SELECT slicer_id, (dayofweek(order_date) + 1)::INT AS order_dayofweek,
       dayname(order_date) AS day_name, sum(cents) / 100 AS total_revenue, count(*) AS order_count
FROM sliced_sales GROUP BY 1, 2, 3
