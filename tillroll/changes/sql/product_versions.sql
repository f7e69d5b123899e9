-- Each product's periods of equal values.
-- uses: product_events
WITH instants AS (
    SELECT *, if(is_delete, NULL, struct_pack(product_name, category, price)) AS held
    FROM product_events
    QUALIFY row_number() OVER (PARTITION BY product_id, changed_at ORDER BY change_id DESC) = 1
),
turns AS (
    SELECT * FROM instants
    QUALIFY held IS DISTINCT FROM
        lag(held) OVER (PARTITION BY product_id ORDER BY changed_at NULLS FIRST)
)
SELECT product_id, (count(held) OVER timeline)::INT AS version_no,
       product_name, category, price,
       changed_at AS valid_from, lead(changed_at) OVER timeline AS valid_to
FROM turns
WINDOW timeline AS (PARTITION BY product_id ORDER BY changed_at NULLS FIRST)
QUALIFY NOT is_delete
