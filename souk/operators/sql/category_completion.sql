-- The category lookup completed with every category used by products.
WITH names AS (
  SELECT product_category_name FROM categories
  UNION SELECT product_category_name FROM products WHERE product_category_name IS NOT NULL
), lk AS (SELECT product_category_name, min(product_category_name_english) AS e FROM categories GROUP BY 1)
SELECT n.product_category_name, lk.e AS product_category_name_english
FROM names n LEFT JOIN lk ON n.product_category_name IS NOT DISTINCT FROM lk.product_category_name
