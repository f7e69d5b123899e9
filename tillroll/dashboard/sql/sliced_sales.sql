-- Each sale once for every saved selection that it passes.
-- uses: sales
SELECT slicer_id, sales.*
FROM saved_slicers JOIN sales
  ON (coalesce(len(year_list), 0) = 0 OR list_contains(year_list, order_year))
 AND (coalesce(len(month_list), 0) = 0 OR list_contains(month_list, order_month))
 AND (coalesce(len(state_list), 0) = 0 OR list_contains(state_list, state))
 AND (coalesce(len(category_list), 0) = 0 OR list_contains(category_list, category))
