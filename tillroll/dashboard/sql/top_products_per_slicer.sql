-- The ten best products of each saved selection.
-- uses: sliced_sales
SELECT slicer_id,
       (row_number() OVER (PARTITION BY slicer_id ORDER BY sum(cents) DESC, product_id))::INT
           AS position,
       product_id, product_name, sum(cents) / 100 AS total_revenue,
       sum(quantity)::BIGINT AS units_sold, avg(price) AS avg_price
FROM sliced_sales
GROUP BY slicer_id, product_id, product_name
QUALIFY position <= 10
