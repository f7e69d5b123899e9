-- The rows of each visual of the dashboard.
-- uses: latest_month_cards, revenue_by_category, revenue_by_state, latest_twelve_months
-- uses: daily_trend, monthly_revenue, revenue_by_weekday, top_customers, order_count_bins
-- uses: customers_per_state, top_products, category_shares
SELECT * FROM (VALUES
    ('executive', 'cards', 1),
    ('executive', 'latest_month_cards', (SELECT count(*) FROM latest_month_cards)),
    ('executive', 'revenue_by_category', (SELECT count(*) FROM revenue_by_category)),
    ('executive', 'top_states', (SELECT least(count(*), 10) FROM revenue_by_state)),
    ('executive', 'last_twelve_months', (SELECT count(*) FROM latest_twelve_months)),
    ('trends', 'daily_revenue', (SELECT count(*) FROM daily_trend)),
    ('trends', 'monthly_growth', (SELECT count(*) FROM monthly_revenue)),
    ('trends', 'weekdays', (SELECT count(*) FROM revenue_by_weekday)),
    ('trends', 'waterfall', (SELECT count(*) FROM monthly_revenue)),
    ('customers', 'top_customers', (SELECT count(*) FROM top_customers)),
    ('customers', 'spend', 1),
    ('customers', 'without_orders', 1),
    ('customers', 'order_count_bins', (SELECT count(*) FROM order_count_bins)),
    ('customers', 'by_state', (SELECT count(*) FROM customers_per_state)),
    ('products', 'top_products', (SELECT count(*) FROM top_products)),
    ('products', 'category_shares', (SELECT count(*) FROM category_shares)),
    ('products', 'never_sold', 1),
    ('products', 'units_by_category', (SELECT count(*) FROM revenue_by_category)),
    ('regions', 'revenue_by_state', (SELECT count(*) FROM revenue_by_state)),
    ('regions', 'top_state', (SELECT least(count(*), 1) FROM revenue_by_state))
) AS sizes (page, visual, row_count)
