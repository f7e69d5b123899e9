-- The ten known customers with the most revenue.
-- uses: sales
SELECT customer_id, customer_name, state, sum(cents) / 100 AS total_revenue,
       count(*) AS order_count,
       (2 * sum(cents) + count(*)) // (2 * count(*)) / 100 AS avg_order_value
FROM sales WHERE customer_name IS NOT NULL
GROUP BY ALL ORDER BY total_revenue DESC, customer_id LIMIT 10
