-- Each month's sales before and after the order changes.
-- uses: sales, merged_sales
SELECT year_month, sum(was)::BIGINT AS orders_before, sum(is_now)::BIGINT AS orders_after,
       sum(was * cents) / 100 AS revenue_before, sum(is_now * cents) / 100 AS revenue_after,
       bool_or(was <> is_now) AS is_restated
FROM (
    SELECT order_id, customer_id, product_id, quantity, discount, order_date, year_month, cents,
           count(*) FILTER (is_before) AS was, count(*) FILTER (NOT is_before) AS is_now
    FROM (SELECT *, true AS is_before FROM sales
          UNION ALL BY NAME SELECT *, false AS is_before FROM merged_sales)
    GROUP BY ALL
)
GROUP BY year_month
