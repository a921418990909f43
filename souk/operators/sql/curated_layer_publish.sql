-- Rows written per curated table.
SELECT 'market_orders' AS table_name, count(*) AS rows FROM market_orders
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'order_items', count(*) FROM order_items
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'sellers', count(*) FROM sellers
UNION ALL SELECT 'payments', count(*) FROM payments
UNION ALL SELECT 'reviews', count(*) FROM reviews
UNION ALL SELECT 'categories', count(*) FROM (
  SELECT product_category_name FROM categories UNION SELECT product_category_name FROM products WHERE product_category_name IS NOT NULL)
UNION ALL SELECT 'geolocation', count(DISTINCT geolocation_zip_code_prefix) FROM geolocation
