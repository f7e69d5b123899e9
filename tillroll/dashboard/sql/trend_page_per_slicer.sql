-- The days, weekdays and months of each saved selection in one table.
-- uses: daily_trend_per_slicer, weekdays_per_slicer, monthly_trend_per_slicer
SELECT slicer_id, 'month' AS grain, year_month AS period, monthly_revenue AS total_revenue,
       order_count, revenue_change, growth_pct, in_last_twelve_months AS in_last_twelve
FROM monthly_trend_per_slicer
UNION ALL
SELECT slicer_id, 'weekday', day_name, total_revenue, order_count, NULL, NULL, NULL
FROM weekdays_per_slicer
UNION ALL
SELECT slicer_id, 'day', order_date::VARCHAR, daily_revenue, daily_orders, NULL, NULL, NULL
FROM daily_trend_per_slicer
