-- Totals per category after all order changes.
-- uses: merged_sales
SELECT category, sum(cents) / 100 AS total_revenue, count(*) AS order_count,
       sum(quantity)::BIGINT AS units_sold
FROM merged_sales GROUP BY category
