-- Each fact with the attributes of its dimension rows.
-- uses: sales
SELECT order_id, customer_id, product_id, order_date, quantity, price, discount, revenue, state,
       category, year_month
FROM sales
