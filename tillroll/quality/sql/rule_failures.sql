-- How many raw rows fail each rule.
-- uses: broken_rules
WITH checks AS (
    SELECT feed, unnest(['missing_id', 'repeated_id'] || own_rules) AS rule
    FROM (VALUES
        ('customers', ['missing_name', 'bad_date']),
        ('products', ['bad_price']),
        ('orders', ['missing_customer', 'missing_product', 'bad_quantity', 'bad_discount',
                    'bad_date'])
    ) AS feeds (feed, own_rules)
)
SELECT feed, rule, count(rules) AS checked_rows,
       count(*) FILTER (if(rule = 'repeated_id', is_repeat, list_contains(rules, rule)))
           AS failed_rows,
       100 * failed_rows / nullif(checked_rows, 0) AS failed_pct
FROM checks LEFT JOIN broken_rules USING (feed)
GROUP BY feed, rule
