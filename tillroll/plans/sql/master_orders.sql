-- The columns of the master export.
-- uses: enriched_orders
SELECT order_id, order_date, year_month, order_year, order_month, order_day, order_dayofweek,
       customer_id, customer_name, city, state, product_id, product_name, category, quantity,
       price, discount, revenue
FROM enriched_orders
