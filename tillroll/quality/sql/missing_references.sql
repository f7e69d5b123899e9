-- The ids that clean orders name but the clean tables lack.
-- uses: clean_orders, clean_products, clean_customers
SELECT 'customer' AS dimension, customer_id AS missing_id,
       if(customer_id IN (SELECT customer_id FROM raw_customers), 'rejected', 'absent') AS cause,
       count(*) AS order_count, sum(quantity)::BIGINT AS units,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM clean_orders ANTI JOIN clean_customers USING (customer_id)
GROUP BY customer_id
UNION ALL
SELECT 'product' AS dimension, product_id AS missing_id,
       if(product_id IN (SELECT product_id FROM raw_products), 'rejected', 'absent') AS cause,
       count(*) AS order_count, sum(quantity)::BIGINT AS units,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM clean_orders ANTI JOIN clean_products USING (product_id)
GROUP BY product_id
