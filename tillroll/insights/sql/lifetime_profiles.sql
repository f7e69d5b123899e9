-- Spend, rhythm, favourite category and status of each clean customer.
-- uses: sales
WITH totals AS (
    SELECT customer_id, count(*) AS orders, sum(cents) AS cents,
           min(order_date) AS first_order_date, max(order_date) AS last_order_date,
           max(nullif(gap, 0))::INT AS longest_gap_days
    FROM (SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date)
                        AS gap
          FROM sales)
    GROUP BY customer_id
),
favourites AS (
    SELECT customer_id, category AS favourite_category
    FROM sales WHERE category IS NOT NULL GROUP BY customer_id, category
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(cents) DESC, category) = 1
)
SELECT customer_id, coalesce(orders, 0) AS order_count, coalesce(cents, 0) / 100 AS total_spend,
       first_order_date, last_order_date, longest_gap_days, favourite_category, days_idle,
       CASE WHEN orders IS NULL THEN 'never' WHEN days_idle > 180 THEN 'lapsed' ELSE 'active' END
           AS status
FROM (
    SELECT *, ((SELECT max(order_date) FROM sales) - last_order_date)::INT AS days_idle
    FROM clean_customers
    LEFT JOIN totals USING (customer_id) LEFT JOIN favourites USING (customer_id)
)
