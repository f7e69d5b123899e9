-- The cards for every subset of the four filter columns.
-- uses: sales
SELECT coalesce(nullif(concat_ws(',', if(grouping(order_year) = 0, 'order_year', NULL),
                                 if(grouping(order_month) = 0, 'order_month', NULL),
                                 if(grouping(state) = 0, 'state', NULL),
                                 if(grouping(category) = 0, 'category', NULL)), ''), 'all')
           AS grouped_by,
       order_year, order_month, state, category, sum(cents) / 100 AS total_revenue,
       count(*) AS total_orders, sum(quantity)::BIGINT AS total_units_sold,
       total_revenue / total_orders AS average_order_value
FROM sales
GROUP BY CUBE (order_year, order_month, state, category)
HAVING count(*) > 0
