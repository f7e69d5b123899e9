-- Pairs that three or more customer ids bought on one day, by listing every pair.
-- uses: sales
WITH items AS (SELECT DISTINCT customer_id, order_date, product_id FROM sales),
buyers AS (SELECT product_id, count(DISTINCT customer_id) AS customers FROM items GROUP BY ALL),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b,
           count(DISTINCT customer_id) AS pair_customers
    FROM items AS a JOIN items AS b USING (customer_id, order_date)
    WHERE a.product_id < b.product_id
    GROUP BY ALL HAVING pair_customers >= 3
)
SELECT pairs.*, a.customers AS customers_a, b.customers AS customers_b,
       pair_customers * (SELECT count(DISTINCT customer_id) FROM items)
           / (a.customers * b.customers) AS lift
FROM pairs
JOIN buyers AS a ON a.product_id = product_a
JOIN buyers AS b ON b.product_id = product_b
