-- The catalogue by falling revenue, in ABC classes.
-- uses: sales
SELECT product_id, cents / 100 AS total_revenue, last_sold, row_number() OVER falling AS position,
       100 * sum(cents) OVER falling / nullif(sum(cents) OVER (), 0) AS cumulative_pct,
       CASE WHEN last_sold IS NULL THEN 'unsold'
            WHEN 100 * (sum(cents) OVER falling - cents) < 80 * sum(cents) OVER () THEN 'A'
            WHEN 100 * (sum(cents) OVER falling - cents) < 95 * sum(cents) OVER () THEN 'B'
            ELSE 'C' END AS revenue_class
FROM (
    SELECT product_id, coalesce(sum(cents), 0) AS cents, max(order_date) AS last_sold
    FROM clean_products LEFT JOIN sales USING (product_id) GROUP BY product_id
)
WINDOW falling AS (ORDER BY cents DESC, product_id)
