-- Clean products that no sale names.
-- uses: sales
SELECT product_id, product_name, category, price
FROM clean_products ANTI JOIN sales USING (product_id)
ORDER BY category NULLS FIRST, product_name, product_id
