-- The known buyers of each month by where they came from, and those of the month before who left.
-- uses: sales
WITH active AS (
    SELECT DISTINCT customer_id, year_month, order_year * 12 + order_month AS month_no
    FROM sales WHERE customer_name IS NOT NULL
),
placed AS (
    SELECT *, (SELECT max(month_no) FROM active AS earlier
               WHERE earlier.customer_id = active.customer_id
                 AND earlier.month_no < active.month_no) AS last_seen
    FROM active
),
months AS (SELECT unnest(range(min(month_no), max(month_no) + 1)) AS month_no FROM active)
SELECT printf('%04d-%02d', (month_no - 1) // 12, (month_no - 1) % 12 + 1) AS year_month,
       count(customer_id) AS active_customers,
       count(customer_id) FILTER (last_seen IS NULL) AS new_customers,
       count(*) FILTER (last_seen = month_no - 1) AS retained_customers,
       count(*) FILTER (last_seen < month_no - 1) AS returned_customers,
       (SELECT count(*) FROM active WHERE active.month_no = months.month_no - 1)
           - count(*) FILTER (last_seen = month_no - 1) AS lost_customers
FROM months LEFT JOIN placed USING (month_no) GROUP BY month_no
