-- The products after all changes.
-- uses: product_events
SELECT product_id, product_name, category, price,
       change_id AS last_change_id
FROM product_events
QUALIFY NOT is_delete AND row_number() OVER (
    PARTITION BY product_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
