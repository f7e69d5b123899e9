-- Live sales by the customer's state when the order was sent, and by the exported state.
-- uses: live_sales, customer_events, clean_customers
SELECT state_then, exported_state, sum(cents) / 100 AS total_revenue, count(*) AS order_count,
       count(DISTINCT customer_id) AS unique_customers
FROM (
    SELECT sent.*, clean_customers.state AS exported_state,
           (SELECT if(is_delete, NULL, event.state) FROM customer_events AS event
            WHERE event.customer_id = sent.customer_id
              AND (changed_at IS NULL OR changed_at <= sent_at)
            ORDER BY changed_at DESC NULLS LAST, change_id DESC LIMIT 1) AS state_then
    FROM live_sales AS sent LEFT JOIN clean_customers USING (customer_id)
)
GROUP BY state_then, exported_state
