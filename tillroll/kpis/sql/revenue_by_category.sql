-- Revenue, orders and the average order per category.
-- uses: sales
SELECT category, sum(cents) / 100 AS total_revenue, count(*) AS order_count,
       (2 * sum(cents) + count(*)) // (2 * count(*)) / 100 AS avg_order_revenue
FROM sales GROUP BY category ORDER BY total_revenue DESC, category NULLS FIRST
