-- The four cards over all sales.
-- uses: sales
SELECT sum(cents) / 100 AS total_revenue, count(order_id) AS total_orders,
       coalesce(total_revenue / nullif(total_orders, 0), 0) AS average_order_value,
       sum(quantity)::BIGINT AS total_units_sold
FROM sales
