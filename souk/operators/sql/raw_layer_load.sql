-- Rows written per raw table: every input row.
SELECT 'market_orders' AS table_name, count(*) AS rows FROM market_orders
UNION ALL
SELECT 'customers' AS table_name, count(*) AS rows FROM customers
UNION ALL
SELECT 'order_items' AS table_name, count(*) AS rows FROM order_items
UNION ALL
SELECT 'products' AS table_name, count(*) AS rows FROM products
UNION ALL
SELECT 'sellers' AS table_name, count(*) AS rows FROM sellers
UNION ALL
SELECT 'payments' AS table_name, count(*) AS rows FROM payments
UNION ALL
SELECT 'reviews' AS table_name, count(*) AS rows FROM reviews
UNION ALL
SELECT 'categories' AS table_name, count(*) AS rows FROM categories
UNION ALL
SELECT 'geolocation' AS table_name, count(*) AS rows FROM geolocation
