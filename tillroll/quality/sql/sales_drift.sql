-- The distance between stored and live sales in each of seven columns.
-- uses: sales, enriched_live_sales
WITH names (column_name, is_number) AS (
    VALUES ('quantity', true), ('discount', true), ('price', true), ('revenue', true),
           ('product_id', false), ('category', false), ('state', false)
),
sizes AS (
    SELECT (SELECT count(*) FROM sales) AS old_sales,
           (SELECT count(*) FROM enriched_live_sales) AS new_sales
),
counts AS (
    SELECT column_name,
           CASE column_name WHEN 'quantity' THEN quantity WHEN 'discount' THEN discount
                WHEN 'price' THEN price WHEN 'revenue' THEN revenue END AS number,
           CASE column_name WHEN 'product_id' THEN product_id WHEN 'category' THEN category
                WHEN 'state' THEN state END AS text,
           count(*) FILTER (NOT is_new) AS olds, count(*) FILTER (is_new) AS news
    FROM names, (SELECT *, false AS is_new FROM sales
                 UNION ALL BY NAME SELECT *, true AS is_new FROM enriched_live_sales)
    GROUP BY ALL
),
gaps AS (
    SELECT counts.*, olds / nullif(old_sales, 0) - news / nullif(new_sales, 0) AS gap,
           sum(olds) OVER rising / nullif(old_sales, 0)
               - sum(news) OVER rising / nullif(new_sales, 0) AS gap_so_far
    FROM counts, sizes
    WINDOW rising AS (PARTITION BY column_name ORDER BY number)
)
SELECT column_name, old_sales, new_sales,
       if(is_number, max(abs(gap_so_far)), sum(abs(gap)) / 2) AS distance,
       coalesce(sum(news) FILTER (olds = 0), 0)::BIGINT AS unseen_sales
FROM names CROSS JOIN sizes LEFT JOIN gaps USING (column_name)
GROUP BY column_name, is_number, old_sales, new_sales
