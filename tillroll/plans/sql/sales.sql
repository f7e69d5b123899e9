-- The clean orders of clean products, with their customer where known and their exact revenue.
-- uses: clean_orders, clean_products, clean_customers
SELECT *,
       (100 * round(quantity * price::VARCHAR::DECIMAL(38, 10)
                    * (1 - discount::VARCHAR::DECIMAL(11, 10)), 2))::BIGINT AS cents,
       cents / 100 AS revenue,
       year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
       strftime(order_date, '%Y-%m') AS year_month, strftime(order_date, '%b %Y') AS month_name
FROM clean_orders
JOIN clean_products USING (product_id)
LEFT JOIN clean_customers USING (customer_id)
