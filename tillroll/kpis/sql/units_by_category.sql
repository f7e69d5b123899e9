-- Units and revenue per category.
-- uses: sales
SELECT category, sum(quantity)::BIGINT AS total_units_sold, sum(cents) / 100 AS total_revenue
FROM sales GROUP BY category ORDER BY total_units_sold DESC, category NULLS LAST
