-- The sales after all order changes.
-- uses: merged_orders, clean_products
SELECT *, strftime(order_date, '%Y-%m') AS year_month,
       (100 * round(quantity * price::VARCHAR::DECIMAL(38, 10)
                    * (1 - discount::VARCHAR::DECIMAL(11, 10)), 2))::BIGINT AS cents
FROM merged_orders JOIN clean_products USING (product_id)
