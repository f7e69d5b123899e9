-- Revenue, share, orders and units of each category in each saved selection.
-- uses: sliced_sales
SELECT slicer_id, category, sum(cents) / 100 AS total_revenue,
       100 * sum(cents) / nullif(sum(sum(cents)) OVER (PARTITION BY slicer_id), 0) AS share_pct,
       count(*) AS order_count, sum(quantity)::BIGINT AS units_sold
FROM sliced_sales GROUP BY slicer_id, category
