-- Buying ids by their number of orders, in bins of five.
-- uses: sales
SELECT (orders - 1) // 5 * 5 + 1 AS min_orders, (orders - 1) // 5 * 5 + 5 AS max_orders,
       count(*) AS customer_count, sum(orders)::BIGINT AS order_count
FROM (SELECT count(*) AS orders FROM sales GROUP BY customer_id)
GROUP BY ALL
