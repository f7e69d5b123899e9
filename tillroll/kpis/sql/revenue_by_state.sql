-- Revenue, orders and different buyers per state.
-- uses: sales
SELECT state, sum(cents) / 100 AS total_revenue, count(*) AS order_count,
       count(DISTINCT customer_id) AS unique_customers
FROM sales WHERE state IS NOT NULL GROUP BY state ORDER BY total_revenue DESC, state
