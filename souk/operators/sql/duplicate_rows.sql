-- Whole-row repeats per raw table (NULLs equal).
SELECT 'market_orders' AS table_name, (SELECT count(*) FROM market_orders) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM market_orders)) AS distinct_rows, (SELECT count(*) FROM market_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM market_orders)) AS duplicate_rows
UNION ALL
SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS distinct_rows, (SELECT count(*) FROM customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS duplicate_rows
UNION ALL
SELECT 'order_items' AS table_name, (SELECT count(*) FROM order_items) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS distinct_rows, (SELECT count(*) FROM order_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS duplicate_rows
UNION ALL
SELECT 'products' AS table_name, (SELECT count(*) FROM products) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS distinct_rows, (SELECT count(*) FROM products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS duplicate_rows
UNION ALL
SELECT 'sellers' AS table_name, (SELECT count(*) FROM sellers) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers)) AS distinct_rows, (SELECT count(*) FROM sellers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers)) AS duplicate_rows
UNION ALL
SELECT 'payments' AS table_name, (SELECT count(*) FROM payments) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)) AS distinct_rows, (SELECT count(*) FROM payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)) AS duplicate_rows
UNION ALL
SELECT 'reviews' AS table_name, (SELECT count(*) FROM reviews) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews)) AS distinct_rows, (SELECT count(*) FROM reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews)) AS duplicate_rows
UNION ALL
SELECT 'categories' AS table_name, (SELECT count(*) FROM categories) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM categories)) AS distinct_rows, (SELECT count(*) FROM categories) - (SELECT count(*) FROM (SELECT DISTINCT * FROM categories)) AS duplicate_rows
UNION ALL
SELECT 'geolocation' AS table_name, (SELECT count(*) FROM geolocation) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM geolocation)) AS distinct_rows, (SELECT count(*) FROM geolocation) - (SELECT count(*) FROM (SELECT DISTINCT * FROM geolocation)) AS duplicate_rows
