-- NULL counts per column of every raw table.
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
