-- Every day from the first sale to the last.
-- uses: sales
SELECT order_date, strftime(order_date, '%Y-%m') AS year_month,
       year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
       day(order_date)::INT AS order_day
FROM (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
               AS order_date
    FROM sales
)
