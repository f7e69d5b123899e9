-- The sales that rank tenth or better in their category.
-- uses: enriched_orders
SELECT order_id, category, rank_in_category, revenue, order_date, product_name, customer_id,
       customer_name
FROM enriched_orders WHERE rank_in_category <= 10
