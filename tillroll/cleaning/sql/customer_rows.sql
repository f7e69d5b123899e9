-- Every customer row of the export and the change log, tidied, with its place among its id's rows.
-- uses: us_states
WITH source AS (
    SELECT * REPLACE (nullif(customer_id, '') AS customer_id,
                      nullif(customer_name, '') AS customer_name,
                      nullif(city, '') AS city, nullif(state, '') AS state,
                      nullif(registration_date, '') AS registration_date)
    FROM (SELECT 'export' AS origin, * FROM raw_customers
          UNION ALL BY NAME SELECT 'log' AS origin, * FROM customer_changes)
)
SELECT origin, change_id, changed_at, change_type, customer_id,
       array_to_string(list_transform(string_split(trim(customer_name, ' '), ' '),
                                      lambda word: upper(word[1]) || lower(word[2:])), ' ')
           AS customer_name,
       coalesce(trim(city, ' '), 'Unknown') AS city,
       coalesce(full_name,
       array_to_string(list_transform(string_split(trim(state, ' '), ' '),
                                      lambda word: upper(word[1]) || lower(word[2:])), ' '),
       'Unknown') AS state,
       CASE WHEN regexp_full_match(source.registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND source.registration_date >= '0001'
            THEN try_cast(source.registration_date AS DATE) END AS registration_date,
       row_number() OVER (
           PARTITION BY customer_id, change_id
           ORDER BY source.customer_name NULLS LAST, source.city NULLS LAST,
                    source.state NULLS LAST, source.registration_date NULLS LAST) AS place
FROM source LEFT JOIN us_states ON code = upper(trim(state, ' ')) AND code != 'NC'
