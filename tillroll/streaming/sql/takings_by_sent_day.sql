-- The live sales per UTC day of sending.
-- uses: live_sales
SELECT sent_day, sum(cents) / 100 AS total_revenue, count(*) AS order_count,
       sum(quantity)::BIGINT AS units_sold
FROM live_sales GROUP BY sent_day
