-- Raw order rows by the first thing that happened to them.
-- uses: order_rows, clean_products, clean_customers
WITH fates AS (
    SELECT CASE
        WHEN order_id IS NULL THEN 1
        WHEN place > min(place) OVER (PARTITION BY order_id, variant) THEN 2
        WHEN place > 1 THEN 3
        WHEN coalesce(quantity, 0) < 1 THEN 4
        WHEN discount NOT BETWEEN 0 AND 1 THEN 5
        WHEN order_date IS NULL THEN 6
        WHEN customer_id IS NULL OR product_id IS NULL THEN 7
        WHEN product_id NOT IN (SELECT product_id FROM raw_products WHERE product_id <> '') THEN 8
        WHEN product_id NOT IN (SELECT product_id FROM clean_products) THEN 9
        WHEN customer_id NOT IN (SELECT customer_id FROM clean_customers) THEN 10
        ELSE 11 END AS fate
    FROM order_rows WHERE origin = 'export'
),
outcomes AS (
    SELECT unnest(['missing_id', 'exact_repeat', 'conflicting_repeat', 'bad_quantity',
                   'bad_discount', 'bad_date', 'missing_reference', 'product_absent',
                   'product_rejected', 'sold_unknown_customer', 'sold_known_customer']) AS outcome,
           unnest(range(1, 12))::INT AS outcome_no
)
SELECT outcome, outcome_no, count(fate) AS row_count
FROM outcomes LEFT JOIN fates ON fate = outcome_no
GROUP BY ALL
