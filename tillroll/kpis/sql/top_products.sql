-- The ten products with the most revenue.
-- uses: sales
SELECT product_id, product_name, category, sum(cents) / 100 AS total_revenue,
       sum(quantity)::BIGINT AS units_sold,
       (2 * sum(cents) + count(*)) // (2 * count(*)) / 100 AS avg_revenue_per_order
FROM sales GROUP BY ALL ORDER BY total_revenue DESC, product_id LIMIT 10
