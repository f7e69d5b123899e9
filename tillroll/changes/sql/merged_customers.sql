-- The customers after all changes.
-- uses: customer_events
SELECT customer_id, customer_name, city, state, registration_date,
       change_id AS last_change_id
FROM customer_events
QUALIFY NOT is_delete AND row_number() OVER (
    PARTITION BY customer_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
