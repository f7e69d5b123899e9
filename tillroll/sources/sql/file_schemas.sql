-- The narrowest type of each header field of each file.
-- uses: csv_records
WITH cells AS (
    SELECT file_name, line_no, generate_subscripts(fields, 1)::INT AS position,
           unnest(fields) AS value
    FROM csv_records
),
filled AS (
    SELECT file_name, position, count(*) AS filled_values,
           CASE WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+')
                              AND try_cast(value AS INT) IS NOT NULL) THEN 'int'
                WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+')
                              AND try_cast(value AS BIGINT) IS NOT NULL) THEN 'bigint'
                WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'double'
                WHEN bool_and(regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                              AND value >= '0001'
                              AND try_cast(value AS DATE) IS NOT NULL) THEN 'date'
           END AS narrowest
    FROM cells WHERE line_no > 1 AND value IS NOT NULL GROUP BY ALL
)
SELECT file_name, position, value AS column_name, coalesce(filled_values, 0) AS filled_values,
       coalesce(narrowest, 'string') AS inferred_type
FROM cells LEFT JOIN filled USING (file_name, position)
WHERE line_no = 1
