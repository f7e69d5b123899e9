-- Registered customers, buyers, orders and revenue of each state that a saved selection lets pass.
-- uses: sliced_sales
SELECT slicer_id, state, customer_count, count(DISTINCT customer_id) AS buying_customers,
       count(order_id) AS order_count, coalesce(sum(cents), 0) / 100 AS total_revenue
FROM (
    SELECT slicer_id, state, count(*) AS customer_count
    FROM saved_slicers JOIN clean_customers
      ON coalesce(len(state_list), 0) = 0 OR list_contains(state_list, state)
    GROUP BY ALL
) LEFT JOIN sliced_sales USING (slicer_id, state)
GROUP BY ALL
