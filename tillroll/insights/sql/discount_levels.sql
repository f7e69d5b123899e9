-- What each discount of each category sells and costs.
-- uses: sales
SELECT category, discount, count(*) AS order_count, sum(quantity)::BIGINT AS units_sold,
       sum(list_cents) / 100 AS list_revenue, sum(cents) / 100 AS total_revenue,
       sum(list_cents - cents) / 100 AS discount_given
FROM (
    SELECT *, (100 * round(quantity * price::VARCHAR::DECIMAL(38, 10), 2))::BIGINT AS list_cents
    FROM sales
)
GROUP BY ALL
