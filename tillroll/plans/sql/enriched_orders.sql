-- Each sale with its calendar fields, category ranks and neighbouring revenues.
-- uses: sales
SELECT customer_id, product_id, order_id, quantity, discount, order_date, product_name, category,
       price, customer_name, city, state, registration_date, revenue, order_year, order_month,
       day(order_date)::INT AS order_day, (dayofweek(order_date) + 1)::INT AS order_dayofweek,
       weekofyear(order_date)::INT AS order_week, year_month, month_name,
       (rank() OVER by_revenue)::INT AS rank_in_category,
       (dense_rank() OVER by_revenue)::INT AS dense_rank_in_category,
       (row_number() OVER (PARTITION BY category ORDER BY cents DESC, order_id))::INT
           AS row_num_in_category,
       lag(revenue) OVER timeline AS prev_order_revenue,
       lead(revenue) OVER timeline AS next_order_revenue
FROM sales
WINDOW by_revenue AS (PARTITION BY category ORDER BY cents DESC),
       timeline AS (PARTITION BY customer_id ORDER BY order_date, order_id)
