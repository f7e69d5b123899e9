-- Revenue and number of all sales.
-- uses: sales
SELECT sum(cents) / 100 AS total_revenue, count(*) AS total_orders FROM sales
