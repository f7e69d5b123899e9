-- Clean customers that no sale names.
-- uses: sales
SELECT customer_id, customer_name, state, registration_date
FROM clean_customers ANTI JOIN sales USING (customer_id)
ORDER BY registration_date, customer_id
