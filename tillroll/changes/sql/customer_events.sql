-- The clean exported customers, and each change that takes effect.
-- uses: customer_rows
SELECT customer_id, customer_name, city, state, registration_date,
       changed_at, change_id, change_type IS NOT DISTINCT FROM 'delete' AS is_delete
FROM customer_rows
WHERE place = 1 AND customer_id IS NOT NULL
  AND (is_delete OR customer_name IS NOT NULL AND registration_date IS NOT NULL)
