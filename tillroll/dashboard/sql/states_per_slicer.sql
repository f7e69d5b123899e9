-- Revenue, orders and buyers of every state with sales in each saved selection.
-- uses: sliced_sales
SELECT slicer_id, state, sum(cents) / 100 AS total_revenue, count(*) AS order_count,
       count(DISTINCT customer_id) AS unique_customers
FROM sliced_sales WHERE state IS NOT NULL GROUP BY slicer_id, state
