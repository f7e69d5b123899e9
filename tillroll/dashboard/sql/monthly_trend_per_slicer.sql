-- Growth, waterfall steps and the last twelve months of each saved selection.
-- uses: sliced_sales
WITH months AS (
    SELECT slicer_id, year_month, order_year * 12 + order_month AS month_no,
           sum(cents) AS cents, count(*) AS order_count
    FROM sliced_sales GROUP BY ALL
)
SELECT this.slicer_id, this.year_month, this.cents / 100 AS monthly_revenue, this.order_count,
       coalesce(100 * (this.cents - before.cents) / nullif(before.cents, 0), 0) AS growth_pct,
       (this.cents - lag(this.cents, 1, 0) OVER in_order) / 100 AS revenue_change,
       sum(this.cents) OVER in_order / 100 AS cumulative_revenue,
       max(this.month_no) OVER (PARTITION BY this.slicer_id) - this.month_no < 12
           AS in_last_twelve_months
FROM months AS this
LEFT JOIN months AS before
  ON before.slicer_id = this.slicer_id AND before.month_no = this.month_no - 1
WINDOW in_order AS (PARTITION BY this.slicer_id ORDER BY this.month_no)
