-- The valid live orders of clean products, with their revenue.
-- uses: valid_live_orders, clean_products
SELECT *, DATE '1970-01-01' + floor(epoch(sent_at) / 86400)::INT AS sent_day,
       (100 * round(quantity * price::VARCHAR::DECIMAL(38, 10)
                    * (1 - discount::VARCHAR::DECIMAL(11, 10)), 2))::BIGINT AS cents,
       cents / 100 AS revenue
FROM valid_live_orders JOIN clean_products USING (product_id)
