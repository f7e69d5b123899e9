-- The archived order lines as typed rows.
-- uses: csv_records
SELECT line_id, fields[1] AS order_id, fields[2] AS customer_id, fields[3] AS product_id,
       CASE WHEN regexp_full_match(fields[4], ' *[+-]?[0-9]+(\.[0-9]+)? *')
            THEN try_cast(split_part(trim(fields[4], ' '), '.', 1) AS INT) END AS quantity,
       CASE WHEN regexp_full_match(fields[5], ' *[+-]?[0-9]+(\.[0-9]+)? *')
            THEN try_cast(trim(fields[5], ' ') AS DOUBLE) END AS discount,
       fields[6] AS order_date,
       len(fields) IS DISTINCT FROM 6
           OR (fields[4] IS NOT NULL AND quantity IS NULL)
           OR (fields[5] IS NOT NULL AND discount IS NULL) AS is_malformed
FROM csv_records WHERE feed = 'orders' AND line_no > 1
