-- Cleaned states that are no US state, with the only state that their letters can stand for.
-- uses: clean_customers, us_states
WITH stray AS (
    SELECT state, count(*) AS customer_count,
           regexp_replace(upper(state), '\PL', '', 'g') AS letters
    FROM clean_customers
    WHERE state != 'Unknown' AND state NOT IN (SELECT full_name FROM us_states)
    GROUP BY state
)
SELECT state, customer_count, if(count(full_name) = 1, min(full_name), NULL) AS proposed_state
FROM stray
LEFT JOIN us_states
  ON letters = code
  OR (length(letters) >= 3 AND starts_with(upper(replace(full_name, ' ', '')), letters))
GROUP BY state, customer_count
