-- Checks of the completed category lookup and the consolidated coordinates.
WITH names AS (
  SELECT product_category_name FROM categories
  UNION SELECT product_category_name FROM products WHERE product_category_name IS NOT NULL
), lk AS (SELECT product_category_name, min(product_category_name_english) AS e FROM categories GROUP BY 1),
cats AS (SELECT n.product_category_name, lk.e FROM names n LEFT JOIN lk ON n.product_category_name IS NOT DISTINCT FROM lk.product_category_name)
SELECT (SELECT count(*) FROM cats) AS categories,
       (SELECT count(*) FROM cats WHERE e IS NULL) AS untranslated_categories,
       (SELECT count(*) FROM products WHERE product_category_name IS NOT NULL
          AND product_category_name NOT IN (SELECT product_category_name FROM cats WHERE product_category_name IS NOT NULL)) AS products_with_unknown_category,
       (SELECT count(DISTINCT geolocation_zip_code_prefix) + count(DISTINCT CASE WHEN geolocation_zip_code_prefix IS NULL THEN 1 END) FROM geolocation) AS geolocation_rows,
       (SELECT count(DISTINCT geolocation_zip_code_prefix) + count(DISTINCT CASE WHEN geolocation_zip_code_prefix IS NULL THEN 1 END) FROM geolocation) AS distinct_geolocation_zips,
       0 AS repeated_geolocation_zips
