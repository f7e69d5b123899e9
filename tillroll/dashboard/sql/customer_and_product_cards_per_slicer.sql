-- Buyers, average spend, idle customers and unsold products of each saved selection.
-- uses: sliced_sales
SELECT slicer_id,
       (SELECT count(DISTINCT customer_id) FROM sliced_sales AS sale
        WHERE sale.slicer_id = slicer.slicer_id) AS buying_customers,
       (SELECT (2 * sum(cents) + count(DISTINCT customer_id))
               // (2 * count(DISTINCT customer_id)) / 100
        FROM sliced_sales AS sale WHERE sale.slicer_id = slicer.slicer_id) AS avg_customer_spend,
       (SELECT count(*) FROM clean_customers
        WHERE (coalesce(len(state_list), 0) = 0 OR list_contains(state_list, state))
          AND customer_id NOT IN (SELECT customer_id FROM sliced_sales AS sale
                                  WHERE sale.slicer_id = slicer.slicer_id))
           AS customers_without_orders,
       (SELECT count(*) FROM clean_products
        WHERE (coalesce(len(category_list), 0) = 0 OR list_contains(category_list, category))
          AND product_id NOT IN (SELECT product_id FROM sliced_sales AS sale
                                 WHERE sale.slicer_id = slicer.slicer_id)) AS products_never_sold
FROM saved_slicers AS slicer
