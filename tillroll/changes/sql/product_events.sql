-- The clean exported products, and each change that takes effect.
-- uses: product_rows
SELECT product_id, product_name, category, price,
       changed_at, change_id, change_type IS NOT DISTINCT FROM 'delete' AS is_delete
FROM product_rows
WHERE place = 1 AND product_id IS NOT NULL
  AND (is_delete OR has_price)
