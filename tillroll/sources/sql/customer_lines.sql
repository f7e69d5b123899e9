-- The archived customer lines as rows.
-- uses: csv_records
SELECT line_id, fields[1] AS customer_id, fields[2] AS customer_name, fields[3] AS city,
       fields[4] AS state, fields[5] AS registration_date,
       len(fields) IS DISTINCT FROM 5 AS is_malformed
FROM csv_records WHERE feed = 'customers' AND line_no > 1
