-- Mean, lowest and highest spend of a buying id.
-- uses: sales
SELECT (2 * sum(cents) + count(*)) // (2 * count(*)) / 100 AS avg_customer_spend,
       min(cents) / 100 AS min_customer_spend, max(cents) / 100 AS max_customer_spend
FROM (SELECT sum(cents) AS cents FROM sales GROUP BY customer_id)
