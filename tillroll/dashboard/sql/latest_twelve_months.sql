-- Monthly revenue in the twelve calendar months up to the latest sale.
-- uses: monthly_revenue
SELECT * FROM monthly_revenue
WHERE year_month > (SELECT strftime(max(order_date) - INTERVAL 12 MONTH, '%Y-%m') FROM sales)
