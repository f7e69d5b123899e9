-- Each valid live order at the price of its time and at the exported price.
-- uses: valid_live_orders, product_events, clean_products
SELECT order_id, product_id, sent_at, price_then, catalogue_price,
       (100 * round(quantity * price_then::VARCHAR::DECIMAL(38, 10)
                    * (1 - discount::VARCHAR::DECIMAL(11, 10)), 2))::BIGINT / 100
           AS revenue_then,
       (100 * round(quantity * catalogue_price::VARCHAR::DECIMAL(38, 10)
                    * (1 - discount::VARCHAR::DECIMAL(11, 10)), 2))::BIGINT / 100
           AS catalogue_revenue
FROM (
    SELECT sent.*, clean_products.price AS catalogue_price,
           (SELECT if(is_delete, NULL, event.price) FROM product_events AS event
            WHERE event.product_id = sent.product_id
              AND (changed_at IS NULL OR changed_at <= sent_at)
            ORDER BY changed_at DESC NULLS LAST, change_id DESC LIMIT 1) AS price_then
    FROM valid_live_orders AS sent LEFT JOIN clean_products USING (product_id)
)
