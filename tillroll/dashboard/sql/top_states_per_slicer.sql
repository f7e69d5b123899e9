-- The ten best states of each saved selection.
-- uses: sliced_sales
SELECT slicer_id,
       (row_number() OVER (PARTITION BY slicer_id ORDER BY sum(cents) DESC, state))::INT
           AS position,
       state, sum(cents) / 100 AS total_revenue, count(*) AS order_count,
       count(DISTINCT customer_id) AS unique_customers
FROM sliced_sales WHERE state IS NOT NULL
GROUP BY slicer_id, state
QUALIFY position <= 10
