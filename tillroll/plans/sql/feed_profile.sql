-- Type, rows and missing values of each raw column.
SELECT 'customers' AS feed,
       unnest(['customer_id', 'customer_name', 'city', 'state', 'registration_date'])
           AS column_name,
       unnest(range(1, 6))::INT AS position,
       unnest(['string', 'string', 'string', 'string', 'string']) AS data_type,
       count(*) AS row_count,
       count(*) - unnest([count(nullif(customer_id, '')), count(nullif(customer_name, '')),
                          count(nullif(city, '')), count(nullif(state, '')),
                          count(nullif(registration_date, ''))])
           AS null_count
FROM raw_customers
UNION ALL
SELECT 'products' AS feed,
       unnest(['product_id', 'product_name', 'category', 'price'])
           AS column_name,
       unnest(range(1, 5))::INT AS position,
       unnest(['string', 'string', 'string', 'double']) AS data_type,
       count(*) AS row_count,
       count(*) - unnest([count(nullif(product_id, '')), count(nullif(product_name, '')),
                          count(nullif(category, '')), count(price)])
           AS null_count
FROM raw_products
UNION ALL
SELECT 'orders' AS feed,
       unnest(['order_id', 'customer_id', 'product_id', 'quantity', 'discount', 'order_date'])
           AS column_name,
       unnest(range(1, 7))::INT AS position,
       unnest(['string', 'string', 'string', 'int', 'double', 'string']) AS data_type,
       count(*) AS row_count,
       count(*) - unnest([count(nullif(order_id, '')), count(nullif(customer_id, '')),
                          count(nullif(product_id, '')), count(quantity), count(discount),
                          count(nullif(order_date, ''))])
           AS null_count
FROM raw_orders
