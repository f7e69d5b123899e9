-- The share of each state's customers that every category reaches.
-- uses: sales
SELECT state, category, count(*) AS order_count, sum(cents) / 100 AS total_revenue,
       count(DISTINCT customer_id) AS buyers,
       100 * count(DISTINCT customer_id)
           / (SELECT count(*) FROM clean_customers WHERE clean_customers.state = sales.state)
           AS reach_pct,
       (SELECT count(*) FROM clean_products
        WHERE clean_products.category IS NOT DISTINCT FROM sales.category) AS products_listed
FROM sales WHERE state IS NOT NULL GROUP BY state, category
