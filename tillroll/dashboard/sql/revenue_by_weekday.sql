-- Revenue and orders per day of the week.
-- uses: sales
SELECT (dayofweek(order_date) + 1)::INT AS order_dayofweek, dayname(order_date) AS day_name,
       sum(cents) / 100 AS total_revenue, count(*) AS order_count
FROM sales GROUP BY ALL
