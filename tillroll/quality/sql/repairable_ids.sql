-- Orphan ids that equal exactly one clean id once case and outer spaces are ignored.
-- uses: missing_references, clean_customers, clean_products
SELECT missing.dimension, missing_id, cause, min(id) AS proposed_id, order_count, units
FROM missing_references AS missing
JOIN (SELECT 'customer' AS dimension, customer_id AS id FROM clean_customers
      UNION ALL SELECT 'product', product_id FROM clean_products) AS clean
  ON clean.dimension = missing.dimension AND upper(trim(id, ' ')) = upper(trim(missing_id, ' '))
GROUP BY missing.dimension, missing_id, cause, order_count, units
HAVING count(*) = 1
