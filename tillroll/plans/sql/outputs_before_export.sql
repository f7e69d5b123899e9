-- What an output folder holds after the KPIs and before the export.
-- uses: cleaning_counts, kpi_sizes
SELECT table_name AS output_name, 'parquet' AS format, 'OK' AS status, rows_after AS row_count
FROM cleaning_counts
UNION ALL SELECT 'orders_enriched', 'parquet', 'OK', count(*) FROM sales
UNION ALL SELECT 'master_enriched_final', 'parquet', 'NOT FOUND', NULL
UNION ALL SELECT kpi_name, 'csv', 'OK', row_count FROM kpi_sizes
