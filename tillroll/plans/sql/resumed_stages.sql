-- The stages of a run that is resumed after a stop among the KPIs.
-- uses: cleaning_counts, kpi_sizes
SELECT * FROM (VALUES
    ('load', 1, 'reused', (SELECT sum(rows_before)::BIGINT FROM cleaning_counts)),
    ('clean', 2, 'reused', (SELECT sum(rows_after)::BIGINT FROM cleaning_counts)),
    ('enrich', 3, 'reused', (SELECT count(*) FROM sales)),
    ('analyse', 4, 'ran', (SELECT sum(row_count)::BIGINT FROM kpi_sizes)),
    ('export', 5, 'ran', (SELECT count(*) FROM sales))
) AS stages (stage, stage_no, action, row_count)
