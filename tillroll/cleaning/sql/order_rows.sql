-- Every order row of the export, the change log and the live feed, parsed and validated.
WITH source AS (
    SELECT * REPLACE (nullif(order_id, '') AS order_id, nullif(customer_id, '') AS customer_id,
                      nullif(product_id, '') AS product_id, nullif(order_date, '') AS order_date)
    FROM (SELECT 'export' AS origin, * FROM raw_orders
          UNION ALL BY NAME SELECT 'log' AS origin, * FROM order_changes
          UNION ALL BY NAME SELECT 'live' AS origin, * FROM live_orders)
),
parsed AS (
    SELECT * REPLACE (
           CASE WHEN discount IS NULL OR isnan(discount) THEN 0 ELSE discount END AS discount,
           CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND order_date >= '0001' THEN try_cast(order_date AS DATE) END AS order_date),
           row_number() OVER precedence AS place, dense_rank() OVER precedence AS variant
    FROM source
    WINDOW precedence AS (
        PARTITION BY origin, order_id, change_id
        ORDER BY customer_id NULLS LAST, product_id NULLS LAST, quantity NULLS LAST,
                 source.discount NULLS LAST, source.order_date NULLS LAST)
)
SELECT *,
       order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
           AND coalesce(quantity, 0) >= 1 AND discount BETWEEN 0 AND 1
           AND order_date IS NOT NULL AS is_valid
FROM parsed
