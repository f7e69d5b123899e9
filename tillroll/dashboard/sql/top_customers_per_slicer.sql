-- The ten best known customers of each saved selection.
-- uses: sliced_sales
SELECT slicer_id,
       (row_number() OVER (PARTITION BY slicer_id ORDER BY sum(cents) DESC, customer_id))::INT
           AS position,
       customer_id, customer_name, sum(cents) / 100 AS total_revenue, count(*) AS order_count,
       (2 * sum(cents) + count(*)) // (2 * count(*)) / 100 AS avg_order_value
FROM sliced_sales WHERE customer_name IS NOT NULL
GROUP BY slicer_id, customer_id, customer_name
QUALIFY position <= 10
