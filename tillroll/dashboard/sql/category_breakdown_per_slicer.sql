-- Revenue, units and share of each category in each saved selection.
-- uses: categories_per_slicer
SELECT slicer_id, category, total_revenue, units_sold AS total_units_sold, share_pct
FROM categories_per_slicer
