-- One valid row per exported customer.
-- uses: customer_rows
SELECT customer_id, customer_name, city, state, registration_date
FROM customer_rows
WHERE origin = 'export' AND place = 1
  AND customer_id IS NOT NULL AND customer_name IS NOT NULL AND registration_date IS NOT NULL
