-- Each live buyer's totals and two latest sales.
-- uses: live_sales
SELECT customer_id, count(*) OVER buyer AS order_count, sum(cents) OVER buyer / 100 AS total_spend,
       order_id AS last_order_id, order_date AS last_order_date, revenue AS last_order_revenue,
       lead(revenue) OVER latest_first AS prev_order_revenue
FROM live_sales
WINDOW buyer AS (PARTITION BY customer_id),
       latest_first AS (PARTITION BY customer_id ORDER BY order_date DESC, order_id DESC)
QUALIFY row_number() OVER latest_first = 1
