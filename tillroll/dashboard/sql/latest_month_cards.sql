-- The cards of the latest month against the month before.
-- uses: adjacent_months
SELECT *, current_value - previous_value AS change_value,
       100 * change_value / nullif(previous_value, 0) AS change_pct
FROM (
    SELECT unnest(['total_revenue', 'total_orders', 'total_units_sold', 'average_order_value'])
               AS measure,
           year_month,
           unnest([cents / 100, orders, units, cents / 100 / orders]) AS current_value,
           unnest(if(orders_before IS NULL, [0, 0, 0, 0],
                     [cents_before / 100, orders_before, units_before,
                      cents_before / 100 / orders_before])) AS previous_value
    FROM (SELECT * FROM adjacent_months ORDER BY month_no DESC LIMIT 1)
)
