-- The steps from each month with sales to the next.
-- uses: sales
SELECT year_month, lag(sum(cents), 1, 0) OVER months / 100 AS start_level,
       (sum(cents) - lag(sum(cents), 1, 0) OVER months) / 100 AS revenue_change,
       sum(cents) / 100 AS monthly_revenue, sum(sum(cents)) OVER months / 100 AS cumulative_revenue
FROM sales GROUP BY year_month
WINDOW months AS (ORDER BY year_month)
