-- Each customer's periods of equal values.
-- uses: customer_events
WITH instants AS (
    SELECT *,
           if(is_delete, NULL, struct_pack(customer_name, city, state, registration_date)) AS held
    FROM customer_events
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1
),
turns AS (
    SELECT * FROM instants
    QUALIFY held IS DISTINCT FROM
        lag(held) OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
)
SELECT customer_id, (count(held) OVER timeline)::INT AS version_no,
       customer_name, city, state, registration_date,
       changed_at AS valid_from, lead(changed_at) OVER timeline AS valid_to
FROM turns
WINDOW timeline AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
QUALIFY NOT is_delete
