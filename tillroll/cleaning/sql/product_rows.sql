-- Every product row of the export and the change log, tidied, with its place among its id's rows.
WITH source AS (
    SELECT * REPLACE (nullif(product_id, '') AS product_id,
                      nullif(product_name, '') AS product_name, nullif(category, '') AS category),
           trim(regexp_replace(nullif(category, ''), '[ \t\n\v\f\r]+', ' ', 'g'), ' ') AS spaced
    FROM (SELECT 'export' AS origin, * FROM raw_products
          UNION ALL BY NAME SELECT 'log' AS origin, * FROM product_changes)
)
SELECT origin, change_id, changed_at, change_type, product_id,
       coalesce(
       array_to_string(list_transform(string_split(trim(product_name, ' '), ' '),
                                      lambda word: upper(word[1]) || lower(word[2:])), ' '),
       'Unknown Product') AS product_name,
       array_to_string(list_transform(string_split(spaced, ' '),
                                      lambda word: upper(word[1]) || lower(word[2:])), ' ')
           AS category,
       price,
       coalesce(isfinite(price) AND price > 0, false) AS has_price,
       row_number() OVER (
           PARTITION BY product_id, change_id
           ORDER BY source.product_name NULLS LAST, source.category NULLS LAST,
                    price NULLS LAST) AS place
FROM source
