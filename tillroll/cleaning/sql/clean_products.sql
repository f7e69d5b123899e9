-- One valid row per exported product.
-- uses: product_rows
SELECT product_id, product_name, category, price
FROM product_rows
WHERE origin = 'export' AND place = 1 AND product_id IS NOT NULL AND has_price
