-- Each category's share of the revenue, per year and overall.
-- uses: sales
SELECT order_year, category, sum(cents) / 100 AS total_revenue,
       100 * sum(cents) / nullif(sum(sum(cents)) OVER (PARTITION BY order_year), 0) AS share_pct
FROM sales GROUP BY GROUPING SETS ((order_year, category), (category))
