-- Registered customers, buyers and revenue per state.
-- uses: sales
SELECT clean_customers.state, count(DISTINCT clean_customers.customer_id) AS customer_count,
       count(DISTINCT sales.customer_id) AS buying_customers,
       coalesce(sum(cents), 0) / 100 AS total_revenue
FROM clean_customers LEFT JOIN sales ON sales.customer_id = clean_customers.customer_id
GROUP BY ALL
