-- Known buyers by the month of their first sale and the months since.
-- uses: sales
WITH placed AS (
    SELECT customer_id, cents, min(year_month) OVER buyer AS cohort_month,
           date_diff('month', min(order_date) OVER buyer, order_date)::INT AS months_since
    FROM sales WHERE customer_name IS NOT NULL
    WINDOW buyer AS (PARTITION BY customer_id)
),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM placed GROUP BY ALL)
SELECT cohort_month, months_since, cohort_size, count(DISTINCT customer_id) AS active_customers,
       100 * active_customers / cohort_size AS retention_pct, sum(cents) / 100 AS total_revenue
FROM placed JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
