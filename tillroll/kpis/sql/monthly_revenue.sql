-- Revenue and orders per month.
-- uses: sales
SELECT year_month, month_name, sum(cents) / 100 AS monthly_revenue, count(*) AS order_count
FROM sales GROUP BY ALL ORDER BY year_month
