-- The sales that differ once the live orders and all three change logs are applied.
-- uses: sales, valid_live_orders, order_events, merged_orders, merged_products, merged_customers
WITH orders AS (
    SELECT * EXCLUDE (last_change_id) FROM merged_orders
    UNION ALL
    SELECT * EXCLUDE (sent_at) FROM valid_live_orders ANTI JOIN order_events USING (order_id)
),
refreshed AS (
    SELECT *, (100 * round(quantity * price::VARCHAR::DECIMAL(38, 10)
                           * (1 - discount::VARCHAR::DECIMAL(11, 10)), 2))::BIGINT / 100 AS revenue
    FROM orders
    JOIN merged_products USING (product_id)
    LEFT JOIN merged_customers USING (customer_id)
)
SELECT order_id,
       CASE WHEN o.revenue IS NULL THEN 'inserted' WHEN n.revenue IS NULL THEN 'deleted'
            ELSE 'updated' END AS action,
       o.revenue AS revenue_before, n.order_date, n.customer_id, n.customer_name, n.state,
       n.product_id, n.category, n.revenue
FROM sales AS o FULL JOIN refreshed AS n USING (order_id)
WHERE (o.order_date, o.customer_id, o.customer_name, o.city, o.state, o.product_id, o.product_name,
       o.category, o.quantity, o.price, o.discount, o.revenue) IS DISTINCT FROM
      (n.order_date, n.customer_id, n.customer_name, n.city, n.state, n.product_id, n.product_name,
       n.category, n.quantity, n.price, n.discount, n.revenue)
