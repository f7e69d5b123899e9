-- The clean exported orders, and each change that takes effect.
-- uses: order_rows
SELECT order_id, customer_id, product_id, quantity, discount, order_date,
       changed_at, change_id, change_type IS NOT DISTINCT FROM 'delete' AS is_delete
FROM order_rows
WHERE origin <> 'live' AND place = 1 AND order_id IS NOT NULL
  AND (is_delete OR is_valid)
