-- Rows and declared columns of each raw table.
SELECT 'market_orders' AS table_name, count(*) AS row_count, CAST(8 AS INTEGER) AS column_count FROM market_orders
UNION ALL
SELECT 'customers' AS table_name, count(*) AS row_count, CAST(5 AS INTEGER) AS column_count FROM customers
UNION ALL
SELECT 'order_items' AS table_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count FROM order_items
UNION ALL
SELECT 'products' AS table_name, count(*) AS row_count, CAST(9 AS INTEGER) AS column_count FROM products
UNION ALL
SELECT 'sellers' AS table_name, count(*) AS row_count, CAST(4 AS INTEGER) AS column_count FROM sellers
UNION ALL
SELECT 'payments' AS table_name, count(*) AS row_count, CAST(5 AS INTEGER) AS column_count FROM payments
UNION ALL
SELECT 'reviews' AS table_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count FROM reviews
UNION ALL
SELECT 'categories' AS table_name, count(*) AS row_count, CAST(2 AS INTEGER) AS column_count FROM categories
UNION ALL
SELECT 'geolocation' AS table_name, count(*) AS row_count, CAST(5 AS INTEGER) AS column_count FROM geolocation
