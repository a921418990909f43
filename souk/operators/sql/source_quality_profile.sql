-- The raw-layer profile as one long table.
SELECT 'table_overview' AS profile, table_name AS subject, 'row_count' AS measure, CAST(row_count AS DOUBLE) AS value FROM (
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
) AS u
UNION ALL
SELECT 'table_overview' AS profile, table_name AS subject, 'column_count' AS measure, CAST(column_count AS DOUBLE) AS value FROM (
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
) AS u
UNION ALL
SELECT 'null_profile' AS profile, table_name || '.' || column_name AS subject, 'missing_count' AS measure, CAST(missing_count AS DOUBLE) AS value FROM (
SELECT 'market_orders' AS table_name, 'order_id' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE order_id IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE order_id IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE order_id IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE order_id IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM market_orders
UNION ALL
SELECT 'market_orders' AS table_name, 'customer_id' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE customer_id IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE customer_id IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE customer_id IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE customer_id IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM market_orders
UNION ALL
SELECT 'market_orders' AS table_name, 'order_status' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE order_status IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE order_status IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE order_status IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE order_status IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM market_orders
UNION ALL
SELECT 'market_orders' AS table_name, 'order_purchase_timestamp' AS column_name, 'timestamp_ntz' AS data_type, count(*) FILTER (WHERE order_purchase_timestamp IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE order_purchase_timestamp IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE order_purchase_timestamp IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE order_purchase_timestamp IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM market_orders
UNION ALL
SELECT 'market_orders' AS table_name, 'order_approved_at' AS column_name, 'timestamp_ntz' AS data_type, count(*) FILTER (WHERE order_approved_at IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE order_approved_at IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE order_approved_at IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE order_approved_at IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM market_orders
UNION ALL
SELECT 'market_orders' AS table_name, 'order_delivered_carrier_date' AS column_name, 'timestamp_ntz' AS data_type, count(*) FILTER (WHERE order_delivered_carrier_date IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE order_delivered_carrier_date IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE order_delivered_carrier_date IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE order_delivered_carrier_date IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM market_orders
UNION ALL
SELECT 'market_orders' AS table_name, 'order_delivered_customer_date' AS column_name, 'timestamp_ntz' AS data_type, count(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE order_delivered_customer_date IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE order_delivered_customer_date IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE order_delivered_customer_date IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM market_orders
UNION ALL
SELECT 'market_orders' AS table_name, 'order_estimated_delivery_date' AS column_name, 'timestamp_ntz' AS data_type, count(*) FILTER (WHERE order_estimated_delivery_date IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE order_estimated_delivery_date IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE order_estimated_delivery_date IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE order_estimated_delivery_date IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM market_orders
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE customer_id IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE customer_id IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE customer_id IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE customer_id IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_unique_id' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE customer_unique_id IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE customer_unique_id IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE customer_unique_id IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE customer_unique_id IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_zip_code_prefix' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE customer_zip_code_prefix IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE customer_zip_code_prefix IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE customer_zip_code_prefix IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE customer_zip_code_prefix IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_city' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE customer_city IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE customer_city IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE customer_city IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE customer_city IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_state' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE customer_state IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE customer_state IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE customer_state IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE customer_state IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM customers
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE order_id IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE order_id IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE order_id IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE order_id IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE order_item_id IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE order_item_id IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE order_item_id IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE order_item_id IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE product_id IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE product_id IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE product_id IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE product_id IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'seller_id' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE seller_id IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE seller_id IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE seller_id IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE seller_id IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'shipping_limit_date' AS column_name, 'timestamp_ntz' AS data_type, count(*) FILTER (WHERE shipping_limit_date IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE shipping_limit_date IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE shipping_limit_date IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE shipping_limit_date IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'price' AS column_name, 'decimal(10,2)' AS data_type, count(*) FILTER (WHERE price IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE price IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE price IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE price IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'freight_value' AS column_name, 'decimal(10,2)' AS data_type, count(*) FILTER (WHERE freight_value IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE freight_value IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE freight_value IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE freight_value IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM order_items
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE product_id IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE product_id IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE product_id IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE product_id IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_category_name' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE product_category_name IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE product_category_name IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE product_category_name IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE product_category_name IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_name_lenght' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE product_name_lenght IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE product_name_lenght IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE product_name_lenght IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE product_name_lenght IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_description_lenght' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE product_description_lenght IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE product_description_lenght IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE product_description_lenght IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE product_description_lenght IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_photos_qty' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE product_photos_qty IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE product_photos_qty IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE product_photos_qty IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE product_photos_qty IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_weight_g' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE product_weight_g IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE product_weight_g IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE product_weight_g IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE product_weight_g IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_length_cm' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE product_length_cm IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE product_length_cm IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE product_length_cm IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE product_length_cm IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_height_cm' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE product_height_cm IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE product_height_cm IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE product_height_cm IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE product_height_cm IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_width_cm' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE product_width_cm IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE product_width_cm IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE product_width_cm IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE product_width_cm IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM products
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE seller_id IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE seller_id IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE seller_id IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE seller_id IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE seller_zip_code_prefix IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE seller_zip_code_prefix IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE seller_zip_code_prefix IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE seller_zip_code_prefix IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_city' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE seller_city IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE seller_city IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE seller_city IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE seller_city IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_state' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE seller_state IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE seller_state IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE seller_state IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE seller_state IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM sellers
UNION ALL
SELECT 'payments' AS table_name, 'order_id' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE order_id IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE order_id IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE order_id IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE order_id IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'payment_sequential' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE payment_sequential IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE payment_sequential IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE payment_sequential IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE payment_sequential IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'payment_type' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE payment_type IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE payment_type IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE payment_type IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE payment_type IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'payment_installments' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE payment_installments IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE payment_installments IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE payment_installments IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE payment_installments IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'payment_value' AS column_name, 'decimal(10,2)' AS data_type, count(*) FILTER (WHERE payment_value IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE payment_value IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE payment_value IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE payment_value IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM payments
UNION ALL
SELECT 'reviews' AS table_name, 'review_id' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE review_id IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE review_id IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE review_id IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE review_id IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'order_id' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE order_id IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE order_id IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE order_id IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE order_id IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'review_score' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE review_score IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE review_score IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE review_score IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE review_score IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'review_comment_title' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE review_comment_title IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE review_comment_title IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE review_comment_title IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE review_comment_title IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'review_comment_message' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE review_comment_message IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE review_comment_message IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE review_comment_message IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE review_comment_message IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'review_creation_date' AS column_name, 'timestamp_ntz' AS data_type, count(*) FILTER (WHERE review_creation_date IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE review_creation_date IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE review_creation_date IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE review_creation_date IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'review_answer_timestamp' AS column_name, 'timestamp_ntz' AS data_type, count(*) FILTER (WHERE review_answer_timestamp IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE review_answer_timestamp IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE review_answer_timestamp IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE review_answer_timestamp IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM reviews
UNION ALL
SELECT 'categories' AS table_name, 'product_category_name' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE product_category_name IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE product_category_name IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE product_category_name IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE product_category_name IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM categories
UNION ALL
SELECT 'categories' AS table_name, 'product_category_name_english' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE product_category_name_english IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE product_category_name_english IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE product_category_name_english IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE product_category_name_english IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM categories
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_zip_code_prefix' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lat' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE geolocation_lat IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE geolocation_lat IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE geolocation_lat IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE geolocation_lat IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lng' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE geolocation_lng IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE geolocation_lng IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE geolocation_lng IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE geolocation_lng IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_city' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE geolocation_city IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE geolocation_city IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE geolocation_city IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE geolocation_city IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_state' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE geolocation_state IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE geolocation_state IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE geolocation_state IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE geolocation_state IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM geolocation
) AS u
UNION ALL
SELECT 'null_profile' AS profile, table_name || '.' || column_name AS subject, 'missing_percent' AS measure, CAST(missing_percent AS DOUBLE) AS value FROM (
SELECT 'market_orders' AS table_name, 'order_id' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE order_id IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE order_id IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE order_id IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE order_id IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM market_orders
UNION ALL
SELECT 'market_orders' AS table_name, 'customer_id' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE customer_id IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE customer_id IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE customer_id IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE customer_id IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM market_orders
UNION ALL
SELECT 'market_orders' AS table_name, 'order_status' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE order_status IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE order_status IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE order_status IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE order_status IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM market_orders
UNION ALL
SELECT 'market_orders' AS table_name, 'order_purchase_timestamp' AS column_name, 'timestamp_ntz' AS data_type, count(*) FILTER (WHERE order_purchase_timestamp IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE order_purchase_timestamp IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE order_purchase_timestamp IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE order_purchase_timestamp IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM market_orders
UNION ALL
SELECT 'market_orders' AS table_name, 'order_approved_at' AS column_name, 'timestamp_ntz' AS data_type, count(*) FILTER (WHERE order_approved_at IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE order_approved_at IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE order_approved_at IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE order_approved_at IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM market_orders
UNION ALL
SELECT 'market_orders' AS table_name, 'order_delivered_carrier_date' AS column_name, 'timestamp_ntz' AS data_type, count(*) FILTER (WHERE order_delivered_carrier_date IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE order_delivered_carrier_date IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE order_delivered_carrier_date IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE order_delivered_carrier_date IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM market_orders
UNION ALL
SELECT 'market_orders' AS table_name, 'order_delivered_customer_date' AS column_name, 'timestamp_ntz' AS data_type, count(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE order_delivered_customer_date IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE order_delivered_customer_date IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE order_delivered_customer_date IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM market_orders
UNION ALL
SELECT 'market_orders' AS table_name, 'order_estimated_delivery_date' AS column_name, 'timestamp_ntz' AS data_type, count(*) FILTER (WHERE order_estimated_delivery_date IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE order_estimated_delivery_date IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE order_estimated_delivery_date IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE order_estimated_delivery_date IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM market_orders
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE customer_id IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE customer_id IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE customer_id IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE customer_id IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_unique_id' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE customer_unique_id IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE customer_unique_id IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE customer_unique_id IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE customer_unique_id IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_zip_code_prefix' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE customer_zip_code_prefix IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE customer_zip_code_prefix IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE customer_zip_code_prefix IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE customer_zip_code_prefix IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_city' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE customer_city IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE customer_city IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE customer_city IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE customer_city IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_state' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE customer_state IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE customer_state IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE customer_state IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE customer_state IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM customers
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE order_id IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE order_id IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE order_id IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE order_id IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE order_item_id IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE order_item_id IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE order_item_id IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE order_item_id IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE product_id IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE product_id IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE product_id IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE product_id IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'seller_id' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE seller_id IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE seller_id IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE seller_id IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE seller_id IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'shipping_limit_date' AS column_name, 'timestamp_ntz' AS data_type, count(*) FILTER (WHERE shipping_limit_date IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE shipping_limit_date IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE shipping_limit_date IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE shipping_limit_date IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'price' AS column_name, 'decimal(10,2)' AS data_type, count(*) FILTER (WHERE price IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE price IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE price IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE price IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'freight_value' AS column_name, 'decimal(10,2)' AS data_type, count(*) FILTER (WHERE freight_value IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE freight_value IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE freight_value IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE freight_value IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM order_items
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE product_id IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE product_id IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE product_id IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE product_id IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_category_name' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE product_category_name IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE product_category_name IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE product_category_name IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE product_category_name IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_name_lenght' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE product_name_lenght IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE product_name_lenght IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE product_name_lenght IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE product_name_lenght IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_description_lenght' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE product_description_lenght IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE product_description_lenght IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE product_description_lenght IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE product_description_lenght IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_photos_qty' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE product_photos_qty IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE product_photos_qty IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE product_photos_qty IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE product_photos_qty IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_weight_g' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE product_weight_g IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE product_weight_g IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE product_weight_g IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE product_weight_g IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_length_cm' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE product_length_cm IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE product_length_cm IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE product_length_cm IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE product_length_cm IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_height_cm' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE product_height_cm IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE product_height_cm IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE product_height_cm IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE product_height_cm IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_width_cm' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE product_width_cm IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE product_width_cm IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE product_width_cm IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE product_width_cm IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM products
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE seller_id IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE seller_id IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE seller_id IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE seller_id IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE seller_zip_code_prefix IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE seller_zip_code_prefix IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE seller_zip_code_prefix IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE seller_zip_code_prefix IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_city' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE seller_city IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE seller_city IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE seller_city IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE seller_city IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_state' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE seller_state IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE seller_state IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE seller_state IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE seller_state IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM sellers
UNION ALL
SELECT 'payments' AS table_name, 'order_id' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE order_id IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE order_id IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE order_id IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE order_id IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'payment_sequential' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE payment_sequential IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE payment_sequential IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE payment_sequential IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE payment_sequential IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'payment_type' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE payment_type IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE payment_type IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE payment_type IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE payment_type IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'payment_installments' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE payment_installments IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE payment_installments IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE payment_installments IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE payment_installments IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'payment_value' AS column_name, 'decimal(10,2)' AS data_type, count(*) FILTER (WHERE payment_value IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE payment_value IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE payment_value IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE payment_value IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM payments
UNION ALL
SELECT 'reviews' AS table_name, 'review_id' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE review_id IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE review_id IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE review_id IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE review_id IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'order_id' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE order_id IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE order_id IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE order_id IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE order_id IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'review_score' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE review_score IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE review_score IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE review_score IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE review_score IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'review_comment_title' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE review_comment_title IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE review_comment_title IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE review_comment_title IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE review_comment_title IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'review_comment_message' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE review_comment_message IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE review_comment_message IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE review_comment_message IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE review_comment_message IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'review_creation_date' AS column_name, 'timestamp_ntz' AS data_type, count(*) FILTER (WHERE review_creation_date IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE review_creation_date IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE review_creation_date IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE review_creation_date IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'review_answer_timestamp' AS column_name, 'timestamp_ntz' AS data_type, count(*) FILTER (WHERE review_answer_timestamp IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE review_answer_timestamp IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE review_answer_timestamp IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE review_answer_timestamp IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM reviews
UNION ALL
SELECT 'categories' AS table_name, 'product_category_name' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE product_category_name IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE product_category_name IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE product_category_name IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE product_category_name IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM categories
UNION ALL
SELECT 'categories' AS table_name, 'product_category_name_english' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE product_category_name_english IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE product_category_name_english IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE product_category_name_english IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE product_category_name_english IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM categories
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_zip_code_prefix' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lat' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE geolocation_lat IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE geolocation_lat IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE geolocation_lat IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE geolocation_lat IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lng' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE geolocation_lng IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE geolocation_lng IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE geolocation_lng IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE geolocation_lng IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_city' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE geolocation_city IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE geolocation_city IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE geolocation_city IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE geolocation_city IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_state' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE geolocation_state IS NULL) AS missing_count, (CASE WHEN (CAST((count(*)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((count(*) FILTER (WHERE geolocation_state IS NULL)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((count(*)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((count(*) FILTER (WHERE geolocation_state IS NULL)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((count(*)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((count(*) FILTER (WHERE geolocation_state IS NULL)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((count(*)) AS HUGEINT))) // (2 * abs(CAST((count(*)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS missing_percent FROM geolocation
) AS u
UNION ALL
SELECT 'duplicate_rows' AS profile, table_name AS subject, 'total_rows' AS measure, CAST(total_rows AS DOUBLE) AS value FROM (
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
) AS u
UNION ALL
SELECT 'duplicate_rows' AS profile, table_name AS subject, 'distinct_rows' AS measure, CAST(distinct_rows AS DOUBLE) AS value FROM (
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
) AS u
UNION ALL
SELECT 'duplicate_rows' AS profile, table_name AS subject, 'duplicate_rows' AS measure, CAST(duplicate_rows AS DOUBLE) AS value FROM (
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
) AS u
UNION ALL
SELECT 'key_check' AS profile, table_name AS subject, 'total_rows' AS measure, CAST(total_rows AS DOUBLE) AS value FROM (
SELECT 'market_orders' AS table_name, (SELECT count(*) FROM market_orders) AS total_rows, (SELECT count(*) FROM market_orders WHERE NOT (order_id IS NOT NULL)) AS null_key_rows, (SELECT count(*) FROM (SELECT DISTINCT order_id FROM market_orders WHERE order_id IS NOT NULL)) AS distinct_keys, (SELECT count(*) FROM market_orders WHERE order_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT order_id FROM market_orders WHERE order_id IS NOT NULL)) AS duplicate_key_rows
UNION ALL
SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS total_rows, (SELECT count(*) FROM customers WHERE NOT (customer_id IS NOT NULL)) AS null_key_rows, (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS distinct_keys, (SELECT count(*) FROM customers WHERE customer_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS duplicate_key_rows
UNION ALL
SELECT 'order_items' AS table_name, (SELECT count(*) FROM order_items) AS total_rows, (SELECT count(*) FROM order_items WHERE NOT (order_id IS NOT NULL AND order_item_id IS NOT NULL)) AS null_key_rows, (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL)) AS distinct_keys, (SELECT count(*) FROM order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL)) AS duplicate_key_rows
UNION ALL
SELECT 'products' AS table_name, (SELECT count(*) FROM products) AS total_rows, (SELECT count(*) FROM products WHERE NOT (product_id IS NOT NULL)) AS null_key_rows, (SELECT count(*) FROM (SELECT DISTINCT product_id FROM products WHERE product_id IS NOT NULL)) AS distinct_keys, (SELECT count(*) FROM products WHERE product_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT product_id FROM products WHERE product_id IS NOT NULL)) AS duplicate_key_rows
UNION ALL
SELECT 'sellers' AS table_name, (SELECT count(*) FROM sellers) AS total_rows, (SELECT count(*) FROM sellers WHERE NOT (seller_id IS NOT NULL)) AS null_key_rows, (SELECT count(*) FROM (SELECT DISTINCT seller_id FROM sellers WHERE seller_id IS NOT NULL)) AS distinct_keys, (SELECT count(*) FROM sellers WHERE seller_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT seller_id FROM sellers WHERE seller_id IS NOT NULL)) AS duplicate_key_rows
UNION ALL
SELECT 'payments' AS table_name, (SELECT count(*) FROM payments) AS total_rows, (SELECT count(*) FROM payments WHERE NOT (order_id IS NOT NULL AND payment_sequential IS NOT NULL)) AS null_key_rows, (SELECT count(*) FROM (SELECT DISTINCT order_id, payment_sequential FROM payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL)) AS distinct_keys, (SELECT count(*) FROM payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT order_id, payment_sequential FROM payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL)) AS duplicate_key_rows
UNION ALL
SELECT 'reviews' AS table_name, (SELECT count(*) FROM reviews) AS total_rows, (SELECT count(*) FROM reviews WHERE NOT (review_id IS NOT NULL AND order_id IS NOT NULL)) AS null_key_rows, (SELECT count(*) FROM (SELECT DISTINCT review_id, order_id FROM reviews WHERE review_id IS NOT NULL AND order_id IS NOT NULL)) AS distinct_keys, (SELECT count(*) FROM reviews WHERE review_id IS NOT NULL AND order_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT review_id, order_id FROM reviews WHERE review_id IS NOT NULL AND order_id IS NOT NULL)) AS duplicate_key_rows
UNION ALL
SELECT 'categories' AS table_name, (SELECT count(*) FROM categories) AS total_rows, (SELECT count(*) FROM categories WHERE NOT (product_category_name IS NOT NULL)) AS null_key_rows, (SELECT count(*) FROM (SELECT DISTINCT product_category_name FROM categories WHERE product_category_name IS NOT NULL)) AS distinct_keys, (SELECT count(*) FROM categories WHERE product_category_name IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT product_category_name FROM categories WHERE product_category_name IS NOT NULL)) AS duplicate_key_rows
) AS u
UNION ALL
SELECT 'key_check' AS profile, table_name AS subject, 'null_key_rows' AS measure, CAST(null_key_rows AS DOUBLE) AS value FROM (
SELECT 'market_orders' AS table_name, (SELECT count(*) FROM market_orders) AS total_rows, (SELECT count(*) FROM market_orders WHERE NOT (order_id IS NOT NULL)) AS null_key_rows, (SELECT count(*) FROM (SELECT DISTINCT order_id FROM market_orders WHERE order_id IS NOT NULL)) AS distinct_keys, (SELECT count(*) FROM market_orders WHERE order_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT order_id FROM market_orders WHERE order_id IS NOT NULL)) AS duplicate_key_rows
UNION ALL
SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS total_rows, (SELECT count(*) FROM customers WHERE NOT (customer_id IS NOT NULL)) AS null_key_rows, (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS distinct_keys, (SELECT count(*) FROM customers WHERE customer_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS duplicate_key_rows
UNION ALL
SELECT 'order_items' AS table_name, (SELECT count(*) FROM order_items) AS total_rows, (SELECT count(*) FROM order_items WHERE NOT (order_id IS NOT NULL AND order_item_id IS NOT NULL)) AS null_key_rows, (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL)) AS distinct_keys, (SELECT count(*) FROM order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL)) AS duplicate_key_rows
UNION ALL
SELECT 'products' AS table_name, (SELECT count(*) FROM products) AS total_rows, (SELECT count(*) FROM products WHERE NOT (product_id IS NOT NULL)) AS null_key_rows, (SELECT count(*) FROM (SELECT DISTINCT product_id FROM products WHERE product_id IS NOT NULL)) AS distinct_keys, (SELECT count(*) FROM products WHERE product_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT product_id FROM products WHERE product_id IS NOT NULL)) AS duplicate_key_rows
UNION ALL
SELECT 'sellers' AS table_name, (SELECT count(*) FROM sellers) AS total_rows, (SELECT count(*) FROM sellers WHERE NOT (seller_id IS NOT NULL)) AS null_key_rows, (SELECT count(*) FROM (SELECT DISTINCT seller_id FROM sellers WHERE seller_id IS NOT NULL)) AS distinct_keys, (SELECT count(*) FROM sellers WHERE seller_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT seller_id FROM sellers WHERE seller_id IS NOT NULL)) AS duplicate_key_rows
UNION ALL
SELECT 'payments' AS table_name, (SELECT count(*) FROM payments) AS total_rows, (SELECT count(*) FROM payments WHERE NOT (order_id IS NOT NULL AND payment_sequential IS NOT NULL)) AS null_key_rows, (SELECT count(*) FROM (SELECT DISTINCT order_id, payment_sequential FROM payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL)) AS distinct_keys, (SELECT count(*) FROM payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT order_id, payment_sequential FROM payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL)) AS duplicate_key_rows
UNION ALL
SELECT 'reviews' AS table_name, (SELECT count(*) FROM reviews) AS total_rows, (SELECT count(*) FROM reviews WHERE NOT (review_id IS NOT NULL AND order_id IS NOT NULL)) AS null_key_rows, (SELECT count(*) FROM (SELECT DISTINCT review_id, order_id FROM reviews WHERE review_id IS NOT NULL AND order_id IS NOT NULL)) AS distinct_keys, (SELECT count(*) FROM reviews WHERE review_id IS NOT NULL AND order_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT review_id, order_id FROM reviews WHERE review_id IS NOT NULL AND order_id IS NOT NULL)) AS duplicate_key_rows
UNION ALL
SELECT 'categories' AS table_name, (SELECT count(*) FROM categories) AS total_rows, (SELECT count(*) FROM categories WHERE NOT (product_category_name IS NOT NULL)) AS null_key_rows, (SELECT count(*) FROM (SELECT DISTINCT product_category_name FROM categories WHERE product_category_name IS NOT NULL)) AS distinct_keys, (SELECT count(*) FROM categories WHERE product_category_name IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT product_category_name FROM categories WHERE product_category_name IS NOT NULL)) AS duplicate_key_rows
) AS u
UNION ALL
SELECT 'key_check' AS profile, table_name AS subject, 'distinct_keys' AS measure, CAST(distinct_keys AS DOUBLE) AS value FROM (
SELECT 'market_orders' AS table_name, (SELECT count(*) FROM market_orders) AS total_rows, (SELECT count(*) FROM market_orders WHERE NOT (order_id IS NOT NULL)) AS null_key_rows, (SELECT count(*) FROM (SELECT DISTINCT order_id FROM market_orders WHERE order_id IS NOT NULL)) AS distinct_keys, (SELECT count(*) FROM market_orders WHERE order_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT order_id FROM market_orders WHERE order_id IS NOT NULL)) AS duplicate_key_rows
UNION ALL
SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS total_rows, (SELECT count(*) FROM customers WHERE NOT (customer_id IS NOT NULL)) AS null_key_rows, (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS distinct_keys, (SELECT count(*) FROM customers WHERE customer_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS duplicate_key_rows
UNION ALL
SELECT 'order_items' AS table_name, (SELECT count(*) FROM order_items) AS total_rows, (SELECT count(*) FROM order_items WHERE NOT (order_id IS NOT NULL AND order_item_id IS NOT NULL)) AS null_key_rows, (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL)) AS distinct_keys, (SELECT count(*) FROM order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL)) AS duplicate_key_rows
UNION ALL
SELECT 'products' AS table_name, (SELECT count(*) FROM products) AS total_rows, (SELECT count(*) FROM products WHERE NOT (product_id IS NOT NULL)) AS null_key_rows, (SELECT count(*) FROM (SELECT DISTINCT product_id FROM products WHERE product_id IS NOT NULL)) AS distinct_keys, (SELECT count(*) FROM products WHERE product_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT product_id FROM products WHERE product_id IS NOT NULL)) AS duplicate_key_rows
UNION ALL
SELECT 'sellers' AS table_name, (SELECT count(*) FROM sellers) AS total_rows, (SELECT count(*) FROM sellers WHERE NOT (seller_id IS NOT NULL)) AS null_key_rows, (SELECT count(*) FROM (SELECT DISTINCT seller_id FROM sellers WHERE seller_id IS NOT NULL)) AS distinct_keys, (SELECT count(*) FROM sellers WHERE seller_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT seller_id FROM sellers WHERE seller_id IS NOT NULL)) AS duplicate_key_rows
UNION ALL
SELECT 'payments' AS table_name, (SELECT count(*) FROM payments) AS total_rows, (SELECT count(*) FROM payments WHERE NOT (order_id IS NOT NULL AND payment_sequential IS NOT NULL)) AS null_key_rows, (SELECT count(*) FROM (SELECT DISTINCT order_id, payment_sequential FROM payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL)) AS distinct_keys, (SELECT count(*) FROM payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT order_id, payment_sequential FROM payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL)) AS duplicate_key_rows
UNION ALL
SELECT 'reviews' AS table_name, (SELECT count(*) FROM reviews) AS total_rows, (SELECT count(*) FROM reviews WHERE NOT (review_id IS NOT NULL AND order_id IS NOT NULL)) AS null_key_rows, (SELECT count(*) FROM (SELECT DISTINCT review_id, order_id FROM reviews WHERE review_id IS NOT NULL AND order_id IS NOT NULL)) AS distinct_keys, (SELECT count(*) FROM reviews WHERE review_id IS NOT NULL AND order_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT review_id, order_id FROM reviews WHERE review_id IS NOT NULL AND order_id IS NOT NULL)) AS duplicate_key_rows
UNION ALL
SELECT 'categories' AS table_name, (SELECT count(*) FROM categories) AS total_rows, (SELECT count(*) FROM categories WHERE NOT (product_category_name IS NOT NULL)) AS null_key_rows, (SELECT count(*) FROM (SELECT DISTINCT product_category_name FROM categories WHERE product_category_name IS NOT NULL)) AS distinct_keys, (SELECT count(*) FROM categories WHERE product_category_name IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT product_category_name FROM categories WHERE product_category_name IS NOT NULL)) AS duplicate_key_rows
) AS u
UNION ALL
SELECT 'key_check' AS profile, table_name AS subject, 'duplicate_key_rows' AS measure, CAST(duplicate_key_rows AS DOUBLE) AS value FROM (
SELECT 'market_orders' AS table_name, (SELECT count(*) FROM market_orders) AS total_rows, (SELECT count(*) FROM market_orders WHERE NOT (order_id IS NOT NULL)) AS null_key_rows, (SELECT count(*) FROM (SELECT DISTINCT order_id FROM market_orders WHERE order_id IS NOT NULL)) AS distinct_keys, (SELECT count(*) FROM market_orders WHERE order_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT order_id FROM market_orders WHERE order_id IS NOT NULL)) AS duplicate_key_rows
UNION ALL
SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS total_rows, (SELECT count(*) FROM customers WHERE NOT (customer_id IS NOT NULL)) AS null_key_rows, (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS distinct_keys, (SELECT count(*) FROM customers WHERE customer_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS duplicate_key_rows
UNION ALL
SELECT 'order_items' AS table_name, (SELECT count(*) FROM order_items) AS total_rows, (SELECT count(*) FROM order_items WHERE NOT (order_id IS NOT NULL AND order_item_id IS NOT NULL)) AS null_key_rows, (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL)) AS distinct_keys, (SELECT count(*) FROM order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL)) AS duplicate_key_rows
UNION ALL
SELECT 'products' AS table_name, (SELECT count(*) FROM products) AS total_rows, (SELECT count(*) FROM products WHERE NOT (product_id IS NOT NULL)) AS null_key_rows, (SELECT count(*) FROM (SELECT DISTINCT product_id FROM products WHERE product_id IS NOT NULL)) AS distinct_keys, (SELECT count(*) FROM products WHERE product_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT product_id FROM products WHERE product_id IS NOT NULL)) AS duplicate_key_rows
UNION ALL
SELECT 'sellers' AS table_name, (SELECT count(*) FROM sellers) AS total_rows, (SELECT count(*) FROM sellers WHERE NOT (seller_id IS NOT NULL)) AS null_key_rows, (SELECT count(*) FROM (SELECT DISTINCT seller_id FROM sellers WHERE seller_id IS NOT NULL)) AS distinct_keys, (SELECT count(*) FROM sellers WHERE seller_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT seller_id FROM sellers WHERE seller_id IS NOT NULL)) AS duplicate_key_rows
UNION ALL
SELECT 'payments' AS table_name, (SELECT count(*) FROM payments) AS total_rows, (SELECT count(*) FROM payments WHERE NOT (order_id IS NOT NULL AND payment_sequential IS NOT NULL)) AS null_key_rows, (SELECT count(*) FROM (SELECT DISTINCT order_id, payment_sequential FROM payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL)) AS distinct_keys, (SELECT count(*) FROM payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT order_id, payment_sequential FROM payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL)) AS duplicate_key_rows
UNION ALL
SELECT 'reviews' AS table_name, (SELECT count(*) FROM reviews) AS total_rows, (SELECT count(*) FROM reviews WHERE NOT (review_id IS NOT NULL AND order_id IS NOT NULL)) AS null_key_rows, (SELECT count(*) FROM (SELECT DISTINCT review_id, order_id FROM reviews WHERE review_id IS NOT NULL AND order_id IS NOT NULL)) AS distinct_keys, (SELECT count(*) FROM reviews WHERE review_id IS NOT NULL AND order_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT review_id, order_id FROM reviews WHERE review_id IS NOT NULL AND order_id IS NOT NULL)) AS duplicate_key_rows
UNION ALL
SELECT 'categories' AS table_name, (SELECT count(*) FROM categories) AS total_rows, (SELECT count(*) FROM categories WHERE NOT (product_category_name IS NOT NULL)) AS null_key_rows, (SELECT count(*) FROM (SELECT DISTINCT product_category_name FROM categories WHERE product_category_name IS NOT NULL)) AS distinct_keys, (SELECT count(*) FROM categories WHERE product_category_name IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT product_category_name FROM categories WHERE product_category_name IS NOT NULL)) AS duplicate_key_rows
) AS u
UNION ALL
SELECT 'orphan_keys' AS profile, relationship AS subject, 'orphan_keys' AS measure, CAST(orphan_keys AS DOUBLE) AS value FROM (
SELECT 'market_orders.customer_id' AS relationship, (SELECT count(*) FROM (SELECT customer_id FROM market_orders EXCEPT SELECT customer_id FROM customers)) AS orphan_keys
UNION ALL
SELECT 'order_items.order_id' AS relationship, (SELECT count(*) FROM (SELECT order_id FROM order_items EXCEPT SELECT order_id FROM market_orders)) AS orphan_keys
UNION ALL
SELECT 'payments.order_id' AS relationship, (SELECT count(*) FROM (SELECT order_id FROM payments EXCEPT SELECT order_id FROM market_orders)) AS orphan_keys
UNION ALL
SELECT 'reviews.order_id' AS relationship, (SELECT count(*) FROM (SELECT order_id FROM reviews EXCEPT SELECT order_id FROM market_orders)) AS orphan_keys
UNION ALL
SELECT 'order_items.product_id' AS relationship, (SELECT count(*) FROM (SELECT product_id FROM order_items EXCEPT SELECT product_id FROM products)) AS orphan_keys
UNION ALL
SELECT 'order_items.seller_id' AS relationship, (SELECT count(*) FROM (SELECT seller_id FROM order_items EXCEPT SELECT seller_id FROM sellers)) AS orphan_keys
) AS u
UNION ALL
SELECT 'childless_keys' AS profile, relationship AS subject, 'childless_keys' AS measure, CAST(childless_keys AS DOUBLE) AS value FROM (
SELECT 'market_orders.customer_id' AS relationship, (SELECT count(*) FROM (SELECT customer_id FROM customers EXCEPT SELECT customer_id FROM market_orders)) AS childless_keys
UNION ALL
SELECT 'order_items.order_id' AS relationship, (SELECT count(*) FROM (SELECT order_id FROM market_orders EXCEPT SELECT order_id FROM order_items)) AS childless_keys
UNION ALL
SELECT 'payments.order_id' AS relationship, (SELECT count(*) FROM (SELECT order_id FROM market_orders EXCEPT SELECT order_id FROM payments)) AS childless_keys
UNION ALL
SELECT 'reviews.order_id' AS relationship, (SELECT count(*) FROM (SELECT order_id FROM market_orders EXCEPT SELECT order_id FROM reviews)) AS childless_keys
UNION ALL
SELECT 'order_items.product_id' AS relationship, (SELECT count(*) FROM (SELECT product_id FROM products EXCEPT SELECT product_id FROM order_items)) AS childless_keys
UNION ALL
SELECT 'order_items.seller_id' AS relationship, (SELECT count(*) FROM (SELECT seller_id FROM sellers EXCEPT SELECT seller_id FROM order_items)) AS childless_keys
) AS u
UNION ALL
SELECT 'relationship_profile' AS profile, relationship AS subject, 'child_rows' AS measure, CAST(child_rows AS DOUBLE) AS value FROM (
SELECT 'market_orders.customer_id' AS relationship, (SELECT count(*) FROM market_orders) AS child_rows, (SELECT count(DISTINCT customer_id) FROM market_orders) AS unique_child_keys, (SELECT count(*) FROM (SELECT customer_id FROM market_orders WHERE customer_id IS NOT NULL EXCEPT SELECT customer_id FROM customers)) AS unmatched_child_keys, (SELECT count(*) FROM (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL EXCEPT SELECT customer_id FROM market_orders)) AS parent_keys_without_child
UNION ALL
SELECT 'order_items.order_id' AS relationship, (SELECT count(*) FROM order_items) AS child_rows, (SELECT count(DISTINCT order_id) FROM order_items) AS unique_child_keys, (SELECT count(*) FROM (SELECT order_id FROM order_items WHERE order_id IS NOT NULL EXCEPT SELECT order_id FROM market_orders)) AS unmatched_child_keys, (SELECT count(*) FROM (SELECT order_id FROM market_orders WHERE order_id IS NOT NULL EXCEPT SELECT order_id FROM order_items)) AS parent_keys_without_child
UNION ALL
SELECT 'payments.order_id' AS relationship, (SELECT count(*) FROM payments) AS child_rows, (SELECT count(DISTINCT order_id) FROM payments) AS unique_child_keys, (SELECT count(*) FROM (SELECT order_id FROM payments WHERE order_id IS NOT NULL EXCEPT SELECT order_id FROM market_orders)) AS unmatched_child_keys, (SELECT count(*) FROM (SELECT order_id FROM market_orders WHERE order_id IS NOT NULL EXCEPT SELECT order_id FROM payments)) AS parent_keys_without_child
UNION ALL
SELECT 'reviews.order_id' AS relationship, (SELECT count(*) FROM reviews) AS child_rows, (SELECT count(DISTINCT order_id) FROM reviews) AS unique_child_keys, (SELECT count(*) FROM (SELECT order_id FROM reviews WHERE order_id IS NOT NULL EXCEPT SELECT order_id FROM market_orders)) AS unmatched_child_keys, (SELECT count(*) FROM (SELECT order_id FROM market_orders WHERE order_id IS NOT NULL EXCEPT SELECT order_id FROM reviews)) AS parent_keys_without_child
UNION ALL
SELECT 'order_items.product_id' AS relationship, (SELECT count(*) FROM order_items) AS child_rows, (SELECT count(DISTINCT product_id) FROM order_items) AS unique_child_keys, (SELECT count(*) FROM (SELECT product_id FROM order_items WHERE product_id IS NOT NULL EXCEPT SELECT product_id FROM products)) AS unmatched_child_keys, (SELECT count(*) FROM (SELECT product_id FROM products WHERE product_id IS NOT NULL EXCEPT SELECT product_id FROM order_items)) AS parent_keys_without_child
UNION ALL
SELECT 'order_items.seller_id' AS relationship, (SELECT count(*) FROM order_items) AS child_rows, (SELECT count(DISTINCT seller_id) FROM order_items) AS unique_child_keys, (SELECT count(*) FROM (SELECT seller_id FROM order_items WHERE seller_id IS NOT NULL EXCEPT SELECT seller_id FROM sellers)) AS unmatched_child_keys, (SELECT count(*) FROM (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL EXCEPT SELECT seller_id FROM order_items)) AS parent_keys_without_child
) AS u
UNION ALL
SELECT 'relationship_profile' AS profile, relationship AS subject, 'unique_child_keys' AS measure, CAST(unique_child_keys AS DOUBLE) AS value FROM (
SELECT 'market_orders.customer_id' AS relationship, (SELECT count(*) FROM market_orders) AS child_rows, (SELECT count(DISTINCT customer_id) FROM market_orders) AS unique_child_keys, (SELECT count(*) FROM (SELECT customer_id FROM market_orders WHERE customer_id IS NOT NULL EXCEPT SELECT customer_id FROM customers)) AS unmatched_child_keys, (SELECT count(*) FROM (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL EXCEPT SELECT customer_id FROM market_orders)) AS parent_keys_without_child
UNION ALL
SELECT 'order_items.order_id' AS relationship, (SELECT count(*) FROM order_items) AS child_rows, (SELECT count(DISTINCT order_id) FROM order_items) AS unique_child_keys, (SELECT count(*) FROM (SELECT order_id FROM order_items WHERE order_id IS NOT NULL EXCEPT SELECT order_id FROM market_orders)) AS unmatched_child_keys, (SELECT count(*) FROM (SELECT order_id FROM market_orders WHERE order_id IS NOT NULL EXCEPT SELECT order_id FROM order_items)) AS parent_keys_without_child
UNION ALL
SELECT 'payments.order_id' AS relationship, (SELECT count(*) FROM payments) AS child_rows, (SELECT count(DISTINCT order_id) FROM payments) AS unique_child_keys, (SELECT count(*) FROM (SELECT order_id FROM payments WHERE order_id IS NOT NULL EXCEPT SELECT order_id FROM market_orders)) AS unmatched_child_keys, (SELECT count(*) FROM (SELECT order_id FROM market_orders WHERE order_id IS NOT NULL EXCEPT SELECT order_id FROM payments)) AS parent_keys_without_child
UNION ALL
SELECT 'reviews.order_id' AS relationship, (SELECT count(*) FROM reviews) AS child_rows, (SELECT count(DISTINCT order_id) FROM reviews) AS unique_child_keys, (SELECT count(*) FROM (SELECT order_id FROM reviews WHERE order_id IS NOT NULL EXCEPT SELECT order_id FROM market_orders)) AS unmatched_child_keys, (SELECT count(*) FROM (SELECT order_id FROM market_orders WHERE order_id IS NOT NULL EXCEPT SELECT order_id FROM reviews)) AS parent_keys_without_child
UNION ALL
SELECT 'order_items.product_id' AS relationship, (SELECT count(*) FROM order_items) AS child_rows, (SELECT count(DISTINCT product_id) FROM order_items) AS unique_child_keys, (SELECT count(*) FROM (SELECT product_id FROM order_items WHERE product_id IS NOT NULL EXCEPT SELECT product_id FROM products)) AS unmatched_child_keys, (SELECT count(*) FROM (SELECT product_id FROM products WHERE product_id IS NOT NULL EXCEPT SELECT product_id FROM order_items)) AS parent_keys_without_child
UNION ALL
SELECT 'order_items.seller_id' AS relationship, (SELECT count(*) FROM order_items) AS child_rows, (SELECT count(DISTINCT seller_id) FROM order_items) AS unique_child_keys, (SELECT count(*) FROM (SELECT seller_id FROM order_items WHERE seller_id IS NOT NULL EXCEPT SELECT seller_id FROM sellers)) AS unmatched_child_keys, (SELECT count(*) FROM (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL EXCEPT SELECT seller_id FROM order_items)) AS parent_keys_without_child
) AS u
UNION ALL
SELECT 'relationship_profile' AS profile, relationship AS subject, 'unmatched_child_keys' AS measure, CAST(unmatched_child_keys AS DOUBLE) AS value FROM (
SELECT 'market_orders.customer_id' AS relationship, (SELECT count(*) FROM market_orders) AS child_rows, (SELECT count(DISTINCT customer_id) FROM market_orders) AS unique_child_keys, (SELECT count(*) FROM (SELECT customer_id FROM market_orders WHERE customer_id IS NOT NULL EXCEPT SELECT customer_id FROM customers)) AS unmatched_child_keys, (SELECT count(*) FROM (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL EXCEPT SELECT customer_id FROM market_orders)) AS parent_keys_without_child
UNION ALL
SELECT 'order_items.order_id' AS relationship, (SELECT count(*) FROM order_items) AS child_rows, (SELECT count(DISTINCT order_id) FROM order_items) AS unique_child_keys, (SELECT count(*) FROM (SELECT order_id FROM order_items WHERE order_id IS NOT NULL EXCEPT SELECT order_id FROM market_orders)) AS unmatched_child_keys, (SELECT count(*) FROM (SELECT order_id FROM market_orders WHERE order_id IS NOT NULL EXCEPT SELECT order_id FROM order_items)) AS parent_keys_without_child
UNION ALL
SELECT 'payments.order_id' AS relationship, (SELECT count(*) FROM payments) AS child_rows, (SELECT count(DISTINCT order_id) FROM payments) AS unique_child_keys, (SELECT count(*) FROM (SELECT order_id FROM payments WHERE order_id IS NOT NULL EXCEPT SELECT order_id FROM market_orders)) AS unmatched_child_keys, (SELECT count(*) FROM (SELECT order_id FROM market_orders WHERE order_id IS NOT NULL EXCEPT SELECT order_id FROM payments)) AS parent_keys_without_child
UNION ALL
SELECT 'reviews.order_id' AS relationship, (SELECT count(*) FROM reviews) AS child_rows, (SELECT count(DISTINCT order_id) FROM reviews) AS unique_child_keys, (SELECT count(*) FROM (SELECT order_id FROM reviews WHERE order_id IS NOT NULL EXCEPT SELECT order_id FROM market_orders)) AS unmatched_child_keys, (SELECT count(*) FROM (SELECT order_id FROM market_orders WHERE order_id IS NOT NULL EXCEPT SELECT order_id FROM reviews)) AS parent_keys_without_child
UNION ALL
SELECT 'order_items.product_id' AS relationship, (SELECT count(*) FROM order_items) AS child_rows, (SELECT count(DISTINCT product_id) FROM order_items) AS unique_child_keys, (SELECT count(*) FROM (SELECT product_id FROM order_items WHERE product_id IS NOT NULL EXCEPT SELECT product_id FROM products)) AS unmatched_child_keys, (SELECT count(*) FROM (SELECT product_id FROM products WHERE product_id IS NOT NULL EXCEPT SELECT product_id FROM order_items)) AS parent_keys_without_child
UNION ALL
SELECT 'order_items.seller_id' AS relationship, (SELECT count(*) FROM order_items) AS child_rows, (SELECT count(DISTINCT seller_id) FROM order_items) AS unique_child_keys, (SELECT count(*) FROM (SELECT seller_id FROM order_items WHERE seller_id IS NOT NULL EXCEPT SELECT seller_id FROM sellers)) AS unmatched_child_keys, (SELECT count(*) FROM (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL EXCEPT SELECT seller_id FROM order_items)) AS parent_keys_without_child
) AS u
UNION ALL
SELECT 'relationship_profile' AS profile, relationship AS subject, 'parent_keys_without_child' AS measure, CAST(parent_keys_without_child AS DOUBLE) AS value FROM (
SELECT 'market_orders.customer_id' AS relationship, (SELECT count(*) FROM market_orders) AS child_rows, (SELECT count(DISTINCT customer_id) FROM market_orders) AS unique_child_keys, (SELECT count(*) FROM (SELECT customer_id FROM market_orders WHERE customer_id IS NOT NULL EXCEPT SELECT customer_id FROM customers)) AS unmatched_child_keys, (SELECT count(*) FROM (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL EXCEPT SELECT customer_id FROM market_orders)) AS parent_keys_without_child
UNION ALL
SELECT 'order_items.order_id' AS relationship, (SELECT count(*) FROM order_items) AS child_rows, (SELECT count(DISTINCT order_id) FROM order_items) AS unique_child_keys, (SELECT count(*) FROM (SELECT order_id FROM order_items WHERE order_id IS NOT NULL EXCEPT SELECT order_id FROM market_orders)) AS unmatched_child_keys, (SELECT count(*) FROM (SELECT order_id FROM market_orders WHERE order_id IS NOT NULL EXCEPT SELECT order_id FROM order_items)) AS parent_keys_without_child
UNION ALL
SELECT 'payments.order_id' AS relationship, (SELECT count(*) FROM payments) AS child_rows, (SELECT count(DISTINCT order_id) FROM payments) AS unique_child_keys, (SELECT count(*) FROM (SELECT order_id FROM payments WHERE order_id IS NOT NULL EXCEPT SELECT order_id FROM market_orders)) AS unmatched_child_keys, (SELECT count(*) FROM (SELECT order_id FROM market_orders WHERE order_id IS NOT NULL EXCEPT SELECT order_id FROM payments)) AS parent_keys_without_child
UNION ALL
SELECT 'reviews.order_id' AS relationship, (SELECT count(*) FROM reviews) AS child_rows, (SELECT count(DISTINCT order_id) FROM reviews) AS unique_child_keys, (SELECT count(*) FROM (SELECT order_id FROM reviews WHERE order_id IS NOT NULL EXCEPT SELECT order_id FROM market_orders)) AS unmatched_child_keys, (SELECT count(*) FROM (SELECT order_id FROM market_orders WHERE order_id IS NOT NULL EXCEPT SELECT order_id FROM reviews)) AS parent_keys_without_child
UNION ALL
SELECT 'order_items.product_id' AS relationship, (SELECT count(*) FROM order_items) AS child_rows, (SELECT count(DISTINCT product_id) FROM order_items) AS unique_child_keys, (SELECT count(*) FROM (SELECT product_id FROM order_items WHERE product_id IS NOT NULL EXCEPT SELECT product_id FROM products)) AS unmatched_child_keys, (SELECT count(*) FROM (SELECT product_id FROM products WHERE product_id IS NOT NULL EXCEPT SELECT product_id FROM order_items)) AS parent_keys_without_child
UNION ALL
SELECT 'order_items.seller_id' AS relationship, (SELECT count(*) FROM order_items) AS child_rows, (SELECT count(DISTINCT seller_id) FROM order_items) AS unique_child_keys, (SELECT count(*) FROM (SELECT seller_id FROM order_items WHERE seller_id IS NOT NULL EXCEPT SELECT seller_id FROM sellers)) AS unmatched_child_keys, (SELECT count(*) FROM (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL EXCEPT SELECT seller_id FROM order_items)) AS parent_keys_without_child
) AS u
UNION ALL
SELECT 'lookup_gaps' AS profile, gap_type AS subject, 'missing_values' AS measure, CAST(missing_values AS DOUBLE) AS value FROM (
SELECT gap_type, count(*) AS missing_values FROM (
SELECT DISTINCT 'category' AS gap_type, product_category_name AS value FROM products
WHERE product_category_name IS NOT NULL AND product_category_name NOT IN (SELECT product_category_name FROM categories WHERE product_category_name IS NOT NULL)
UNION ALL
SELECT DISTINCT 'customer_zip', customer_zip_code_prefix FROM customers
WHERE customer_zip_code_prefix IS NOT NULL AND customer_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL)
UNION ALL
SELECT DISTINCT 'seller_zip', seller_zip_code_prefix FROM sellers
WHERE seller_zip_code_prefix IS NOT NULL AND seller_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL)
) AS gg GROUP BY gap_type
) AS u
