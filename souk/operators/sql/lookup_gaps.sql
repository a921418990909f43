-- Untranslated categories and ZIP prefixes without coordinates.
SELECT DISTINCT 'category' AS gap_type, product_category_name AS value FROM products
WHERE product_category_name IS NOT NULL AND product_category_name NOT IN (SELECT product_category_name FROM categories WHERE product_category_name IS NOT NULL)
UNION ALL
SELECT DISTINCT 'customer_zip', customer_zip_code_prefix FROM customers
WHERE customer_zip_code_prefix IS NOT NULL AND customer_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL)
UNION ALL
SELECT DISTINCT 'seller_zip', seller_zip_code_prefix FROM sellers
WHERE seller_zip_code_prefix IS NOT NULL AND seller_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL)
