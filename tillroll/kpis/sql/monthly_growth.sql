-- Growth over the latest earlier month with sales.
-- uses: sales
SELECT year_month, month_name, total / 100 AS monthly_revenue, earlier / 100 AS prev_month_revenue,
       sign(total - earlier) * ((20000 * abs(total - earlier) + earlier) // nullif(2 * earlier, 0))
           / 100 AS growth_rate_pct
FROM (
    SELECT year_month, month_name, sum(cents) AS total,
           lag(sum(cents)) OVER (ORDER BY year_month) AS earlier
    FROM sales GROUP BY year_month, month_name
)
ORDER BY year_month
