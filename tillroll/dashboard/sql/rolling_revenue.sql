-- Daily revenue per category with moving totals.
-- uses: sales, sales_calendar
WITH days AS (
    SELECT category, order_date, sum(cents) AS cents
    FROM (
        SELECT category, order_date, cents FROM sales
        UNION ALL
        SELECT category, unnest((SELECT list(order_date) FROM sales_calendar)), 0
        FROM (SELECT DISTINCT category FROM sales)
    )
    GROUP BY ALL
)
SELECT category, order_date, cents / 100 AS daily_revenue,
       sum(cents) OVER (timeline RANGE INTERVAL 6 DAY PRECEDING) / 100 AS revenue_7d,
       sum(cents) OVER (timeline RANGE INTERVAL 27 DAY PRECEDING) / 100 AS revenue_28d,
       sum(cents) OVER (PARTITION BY category, year(order_date) ORDER BY order_date) / 100
           AS revenue_ytd,
       sum(cents) OVER (timeline RANGE BETWEEN INTERVAL 391 DAY PRECEDING
                                           AND INTERVAL 364 DAY PRECEDING) / 100
           AS revenue_28d_last_year
FROM days
WINDOW timeline AS (PARTITION BY category ORDER BY order_date)
