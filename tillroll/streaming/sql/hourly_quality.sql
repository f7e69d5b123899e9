-- The findings on the live feed per UTC hour.
-- uses: order_rows, clean_products
SELECT to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start,
       count(*) AS rows_received, count(*) FILTER (place = 1) AS order_count,
       count(*) FILTER (place > 1) AS repeated_rows,
       count(*) FILTER (place = 1 AND NOT is_valid) AS invalid_orders,
       count(*) FILTER (place = 1 AND is_valid AND epoch(order_date + 1) <= epoch(sent_at))
           AS late_orders,
       count(*) FILTER (place = 1 AND is_valid AND price IS NULL) AS unknown_product_orders
FROM order_rows LEFT JOIN clean_products USING (product_id)
WHERE origin = 'live'
GROUP BY hour_start
