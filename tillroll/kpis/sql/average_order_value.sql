-- Revenue per sale.
-- uses: sales
SELECT (2 * sum(cents) + count(*)) // (2 * count(*)) / 100 AS average_order_value,
       sum(cents) / 100 AS total_revenue, count(*) AS total_orders
FROM sales
