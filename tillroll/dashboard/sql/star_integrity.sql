-- How the facts and each dimension match.
-- uses: sales, sales_calendar
SELECT *, repeated_keys = 0 AND unmatched_facts = 0 AS is_sound
FROM (
    SELECT 'dim_customers' AS dimension,
           (SELECT count(*) FROM clean_customers) AS dimension_rows,
           (SELECT count(*)
            FROM (SELECT 1 FROM clean_customers GROUP BY customer_id HAVING count(*) > 1))
               AS repeated_keys,
           (SELECT count(*) FROM clean_customers ANTI JOIN sales USING (customer_id))
               AS unused_rows,
           count(*) AS unmatched_facts, count(DISTINCT customer_id) AS unmatched_keys
    FROM sales ANTI JOIN clean_customers USING (customer_id)
    UNION ALL
    SELECT 'dim_products' AS dimension,
           (SELECT count(*) FROM clean_products) AS dimension_rows,
           (SELECT count(*)
            FROM (SELECT 1 FROM clean_products GROUP BY product_id HAVING count(*) > 1))
               AS repeated_keys,
           (SELECT count(*) FROM clean_products ANTI JOIN sales USING (product_id))
               AS unused_rows,
           count(*) AS unmatched_facts, count(DISTINCT product_id) AS unmatched_keys
    FROM sales ANTI JOIN clean_products USING (product_id)
    UNION ALL
    SELECT 'dim_date' AS dimension,
           (SELECT count(*) FROM sales_calendar) AS dimension_rows,
           (SELECT count(*)
            FROM (SELECT 1 FROM sales_calendar GROUP BY order_date HAVING count(*) > 1))
               AS repeated_keys,
           (SELECT count(*) FROM sales_calendar ANTI JOIN sales USING (order_date))
               AS unused_rows,
           count(*) AS unmatched_facts, count(DISTINCT order_date) AS unmatched_keys
    FROM sales ANTI JOIN sales_calendar USING (order_date)
)
