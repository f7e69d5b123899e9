-- The live sales with their product and customer.
-- uses: live_sales, clean_customers
SELECT order_id, customer_id, product_id, quantity, discount, order_date,
       strftime(order_date, '%Y-%m') AS year_month, product_name, category, price, customer_name,
       state, revenue
FROM live_sales LEFT JOIN clean_customers USING (customer_id)
