-- The ten best products of each span of seven UTC days.
-- uses: live_sales
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY sum(cents) DESC, product_id))::INT
           AS position,
       product_id, sum(cents) / 100 AS total_revenue, sum(quantity)::BIGINT AS units_sold
FROM (SELECT *, sent_day - unnest(range(7))::INT AS window_start FROM live_sales)
GROUP BY window_start, product_id
QUALIFY position <= 10
