-- Count, mean, sample deviation and range of the four measures.
-- uses: sales
WITH observed AS (
    SELECT 'quantity' AS measure, quantity::DOUBLE AS value FROM sales
    UNION ALL SELECT 'price', price FROM sales
    UNION ALL SELECT 'discount', discount FROM sales
    UNION ALL SELECT 'revenue', revenue FROM sales
    UNION ALL SELECT unnest(['quantity', 'price', 'discount', 'revenue']), NULL
)
SELECT measure, count(value) AS value_count, avg(value) AS mean_value,
       stddev_samp(value) AS stddev_value, min(value) AS min_value, max(value) AS max_value
FROM observed GROUP BY measure
