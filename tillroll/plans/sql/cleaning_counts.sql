-- Rows of each feed before and after cleaning.
-- uses: clean_customers, clean_products, clean_orders
SELECT *, rows_before - rows_after AS rows_removed, rows_after AS rows_read_back
FROM (VALUES
    ('customers_clean',
     (SELECT count(*) FROM raw_customers), (SELECT count(*) FROM clean_customers)),
    ('products_clean',
     (SELECT count(*) FROM raw_products), (SELECT count(*) FROM clean_products)),
    ('orders_clean',
     (SELECT count(*) FROM raw_orders), (SELECT count(*) FROM clean_orders))
) AS counts (table_name, rows_before, rows_after)
