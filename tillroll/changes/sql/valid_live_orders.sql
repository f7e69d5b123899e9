-- Each valid live order once.
-- uses: order_rows
SELECT order_id, customer_id, product_id, quantity, discount, order_date, sent_at
FROM order_rows WHERE origin = 'live' AND place = 1 AND is_valid
