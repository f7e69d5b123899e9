-- The new sales of the live batch and their stored neighbours.
-- uses: sales, live_sales
SELECT order_id, customer_id, order_date, revenue,
       lag(revenue) OVER timeline AS prev_order_revenue,
       lead(revenue) OVER timeline AS next_order_revenue, is_new
FROM (
    SELECT order_id, customer_id, order_date, revenue, false AS is_new FROM sales
    UNION ALL
    SELECT order_id, customer_id, order_date, revenue, true
    FROM live_sales ANTI JOIN clean_orders USING (order_id)
)
WINDOW timeline AS (PARTITION BY customer_id ORDER BY order_date, order_id)
QUALIFY is_new OR lag(is_new) OVER timeline OR lead(is_new) OVER timeline
