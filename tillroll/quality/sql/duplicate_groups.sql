-- Customers of one place whose names are connected by single edits, by comparing all pairs.
-- uses: clean_customers
WITH RECURSIVE people AS (
    SELECT customer_id, state, lower(city) AS city, lower(customer_name) AS name
    FROM clean_customers
    WHERE customer_name <> '' AND city NOT IN ('', 'Unknown') AND state NOT IN ('', 'Unknown')
),
shorter_links AS (
    SELECT a.customer_id AS a, b.customer_id AS b
    FROM people AS a JOIN people AS b USING (state, city)
    WHERE length(a.name) - length(b.name) IN (0, 1)
      AND (a.name[1:2] = b.name[1:2] OR a.name[-2:] = b.name[-2:] OR length(a.name) < 5)
      AND list_bool_or(list_transform(range(1, length(a.name) + 1), lambda gap:
              left(a.name, gap - 1) || a.name[gap + 1:]
                  IN (b.name, left(b.name, gap - 1) || b.name[gap + 1:])))
),
links AS (SELECT a, b FROM shorter_links UNION SELECT b, a FROM shorter_links),
reach (customer_id, other) AS (
    SELECT a, b FROM links
    UNION
    SELECT customer_id, b FROM reach JOIN links ON a = other
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size
FROM reach GROUP BY customer_id HAVING count(*) > 1
