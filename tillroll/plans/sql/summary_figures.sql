-- All figures of the summary report.
-- uses: average_order_value, measure_statistics, cleaning_counts, kpi_sizes
SELECT 'top_line' AS section,
       unnest(['total_revenue', 'total_orders', 'average_order_value']) AS metric,
       unnest([total_revenue, total_orders, totals.average_order_value]) AS value
FROM average_order_value AS totals
UNION ALL
SELECT 'statistics', measure || unnest(['_count', '_mean', '_stddev', '_min', '_max']),
       unnest([value_count, mean_value, stddev_value, min_value, max_value])
FROM measure_statistics
UNION ALL SELECT 'tables', table_name, rows_after FROM cleaning_counts
UNION ALL SELECT 'tables', unnest(['orders_enriched', 'master_enriched_final']), count(*) FROM sales
UNION ALL SELECT 'kpis', kpi_name, row_count FROM kpi_sizes
