-- The four cards of each saved selection.
-- uses: sliced_sales
SELECT slicer_id, sum(cents) / 100 AS total_revenue, count(order_id) AS total_orders,
       coalesce(total_revenue / nullif(total_orders, 0), 0) AS average_order_value,
       sum(quantity)::BIGINT AS total_units_sold
FROM saved_slicers LEFT JOIN sliced_sales USING (slicer_id)
GROUP BY slicer_id
