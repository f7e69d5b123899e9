-- Quintile scores of each known buyer.
-- uses: sales
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT
           AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_spend) - 1) // count(*) OVER ())::INT AS spend_score
FROM (
    SELECT customer_id,
           ((SELECT max(order_date) FROM sales) - max(order_date))::INT AS recency_days,
           count(*) AS order_count, sum(cents) / 100 AS total_spend
    FROM sales WHERE customer_name IS NOT NULL GROUP BY customer_id
)
