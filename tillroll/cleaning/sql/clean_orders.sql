-- One valid row per exported order.
-- uses: order_rows
SELECT order_id, customer_id, product_id, quantity, discount, order_date
FROM order_rows
WHERE origin = 'export' AND place = 1 AND is_valid
