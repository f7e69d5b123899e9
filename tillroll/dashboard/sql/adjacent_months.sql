-- The totals of each month with sales, beside those of the calendar month before.
-- uses: sales
WITH months AS (
    SELECT year_month, order_year * 12 + order_month AS month_no, sum(cents) AS cents,
           count(*) AS orders, sum(quantity) AS units
    FROM sales GROUP BY ALL
)
SELECT this.*, earlier.cents AS cents_before, earlier.orders AS orders_before,
       earlier.units AS units_before
FROM months AS this LEFT JOIN months AS earlier ON earlier.month_no = this.month_no - 1
