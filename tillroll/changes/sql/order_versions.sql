-- Orders per month in the export, at the ends of January and February 2025, and after all changes.
-- uses: order_events
SELECT version_no, strftime(order_date, '%Y-%m') AS year_month, count(*) AS order_count,
       sum(quantity)::BIGINT AS units, count(DISTINCT customer_id) AS customer_count
FROM (
    SELECT *
    FROM (VALUES (0, TIMESTAMPTZ '-infinity'), (1, TIMESTAMPTZ '2025-02-01 00:00:00+00'),
                 (2, TIMESTAMPTZ '2025-03-01 00:00:00+00'), (3, TIMESTAMPTZ 'infinity'))
             AS versions (version_no, cutoff)
    JOIN order_events ON changed_at IS NULL OR changed_at < cutoff
    QUALIFY NOT is_delete AND row_number() OVER (
        PARTITION BY version_no, order_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
)
GROUP BY ALL
