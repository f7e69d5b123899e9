-- The archived product lines as typed rows.
-- uses: csv_records
SELECT line_id, fields[1] AS product_id, fields[2] AS product_name, fields[3] AS category,
       CASE WHEN regexp_full_match(fields[4], ' *[+-]?[0-9]+(\.[0-9]+)? *')
            THEN try_cast(trim(fields[4], ' ') AS DOUBLE) END AS price,
       len(fields) IS DISTINCT FROM 4 OR (fields[4] IS NOT NULL AND price IS NULL) AS is_malformed
FROM csv_records WHERE feed = 'products' AND line_no > 1
