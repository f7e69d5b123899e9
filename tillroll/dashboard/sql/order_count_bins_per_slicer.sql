-- Buying ids by their number of orders in each saved selection, in bins of five.
-- uses: sliced_sales
SELECT slicer_id, (orders - 1) // 5 * 5 + 1 AS min_orders, (orders - 1) // 5 * 5 + 5 AS max_orders,
       count(*) AS customer_count, sum(orders)::BIGINT AS order_count
FROM (SELECT slicer_id, count(*) AS orders FROM sliced_sales GROUP BY slicer_id, customer_id)
GROUP BY ALL
