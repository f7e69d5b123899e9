-- The orders after all changes.
-- uses: order_events
SELECT order_id, customer_id, product_id, quantity, discount, order_date,
       change_id AS last_change_id
FROM order_events
QUALIFY NOT is_delete AND row_number() OVER (
    PARTITION BY order_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
