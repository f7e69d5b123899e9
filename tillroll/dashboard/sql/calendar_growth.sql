-- Growth over the calendar month just before.
-- uses: adjacent_months
SELECT year_month, cents / 100 AS monthly_revenue, cents_before / 100 AS prev_month_revenue,
       coalesce(100 * (cents - cents_before) / nullif(cents_before, 0), 0) AS growth_pct
FROM adjacent_months
