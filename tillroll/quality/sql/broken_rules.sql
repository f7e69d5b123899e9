-- Every raw row with the rules that it breaks, and whether another row of its id comes first.
-- uses: customer_rows, product_rows, order_rows
SELECT feed, row_id, row_id IS NOT NULL AND place > 1 AS is_repeat,
       list_sort(list_filter(list_append(rules, if(row_id IS NULL, 'missing_id', NULL)),
                             lambda rule: rule IS NOT NULL)) AS rules
FROM (
    SELECT 'customers' AS feed, customer_id AS row_id, place, origin,
           [if(customer_name IS NULL, 'missing_name', NULL),
            if(registration_date IS NULL, 'bad_date', NULL)] AS rules
    FROM customer_rows
    UNION ALL
    SELECT 'products', product_id, place, origin, [if(has_price, NULL, 'bad_price')]
    FROM product_rows
    UNION ALL
    SELECT 'orders', order_id, place, origin,
           [if(customer_id IS NULL, 'missing_customer', NULL),
            if(product_id IS NULL, 'missing_product', NULL),
            if(quantity >= 1, NULL, 'bad_quantity'),
            if(discount BETWEEN 0 AND 1, NULL, 'bad_discount'),
            if(order_date IS NULL, 'bad_date', NULL)]
    FROM order_rows
)
WHERE origin = 'export'
