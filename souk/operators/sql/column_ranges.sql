-- Min, max (as text) and distinct counts of numeric and time columns.
SELECT 'market_orders' AS table_name, 'order_purchase_timestamp' AS column_name, strftime(min(order_purchase_timestamp), '%Y-%m-%d %H:%M:%S') AS min_value, strftime(max(order_purchase_timestamp), '%Y-%m-%d %H:%M:%S') AS max_value, count(DISTINCT order_purchase_timestamp) AS distinct_values, count(DISTINCT order_purchase_timestamp) = count(*) AS is_unique FROM market_orders
UNION ALL
SELECT 'market_orders' AS table_name, 'order_approved_at' AS column_name, strftime(min(order_approved_at), '%Y-%m-%d %H:%M:%S') AS min_value, strftime(max(order_approved_at), '%Y-%m-%d %H:%M:%S') AS max_value, count(DISTINCT order_approved_at) AS distinct_values, count(DISTINCT order_approved_at) = count(*) AS is_unique FROM market_orders
UNION ALL
SELECT 'market_orders' AS table_name, 'order_delivered_carrier_date' AS column_name, strftime(min(order_delivered_carrier_date), '%Y-%m-%d %H:%M:%S') AS min_value, strftime(max(order_delivered_carrier_date), '%Y-%m-%d %H:%M:%S') AS max_value, count(DISTINCT order_delivered_carrier_date) AS distinct_values, count(DISTINCT order_delivered_carrier_date) = count(*) AS is_unique FROM market_orders
UNION ALL
SELECT 'market_orders' AS table_name, 'order_delivered_customer_date' AS column_name, strftime(min(order_delivered_customer_date), '%Y-%m-%d %H:%M:%S') AS min_value, strftime(max(order_delivered_customer_date), '%Y-%m-%d %H:%M:%S') AS max_value, count(DISTINCT order_delivered_customer_date) AS distinct_values, count(DISTINCT order_delivered_customer_date) = count(*) AS is_unique FROM market_orders
UNION ALL
SELECT 'market_orders' AS table_name, 'order_estimated_delivery_date' AS column_name, strftime(min(order_estimated_delivery_date), '%Y-%m-%d %H:%M:%S') AS min_value, strftime(max(order_estimated_delivery_date), '%Y-%m-%d %H:%M:%S') AS max_value, count(DISTINCT order_estimated_delivery_date) AS distinct_values, count(DISTINCT order_estimated_delivery_date) = count(*) AS is_unique FROM market_orders
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, CAST(min(order_item_id) AS VARCHAR) AS min_value, CAST(max(order_item_id) AS VARCHAR) AS max_value, count(DISTINCT order_item_id) AS distinct_values, count(DISTINCT order_item_id) = count(*) AS is_unique FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'shipping_limit_date' AS column_name, strftime(min(shipping_limit_date), '%Y-%m-%d %H:%M:%S') AS min_value, strftime(max(shipping_limit_date), '%Y-%m-%d %H:%M:%S') AS max_value, count(DISTINCT shipping_limit_date) AS distinct_values, count(DISTINCT shipping_limit_date) = count(*) AS is_unique FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'price' AS column_name, CAST(min(price) AS VARCHAR) AS min_value, CAST(max(price) AS VARCHAR) AS max_value, count(DISTINCT price) AS distinct_values, count(DISTINCT price) = count(*) AS is_unique FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'freight_value' AS column_name, CAST(min(freight_value) AS VARCHAR) AS min_value, CAST(max(freight_value) AS VARCHAR) AS max_value, count(DISTINCT freight_value) AS distinct_values, count(DISTINCT freight_value) = count(*) AS is_unique FROM order_items
UNION ALL
SELECT 'products' AS table_name, 'product_name_lenght' AS column_name, CAST(min(product_name_lenght) AS VARCHAR) AS min_value, CAST(max(product_name_lenght) AS VARCHAR) AS max_value, count(DISTINCT product_name_lenght) AS distinct_values, count(DISTINCT product_name_lenght) = count(*) AS is_unique FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_description_lenght' AS column_name, CAST(min(product_description_lenght) AS VARCHAR) AS min_value, CAST(max(product_description_lenght) AS VARCHAR) AS max_value, count(DISTINCT product_description_lenght) AS distinct_values, count(DISTINCT product_description_lenght) = count(*) AS is_unique FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_photos_qty' AS column_name, CAST(min(product_photos_qty) AS VARCHAR) AS min_value, CAST(max(product_photos_qty) AS VARCHAR) AS max_value, count(DISTINCT product_photos_qty) AS distinct_values, count(DISTINCT product_photos_qty) = count(*) AS is_unique FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_weight_g' AS column_name, CAST(min(product_weight_g) AS VARCHAR) AS min_value, CAST(max(product_weight_g) AS VARCHAR) AS max_value, count(DISTINCT product_weight_g) AS distinct_values, count(DISTINCT product_weight_g) = count(*) AS is_unique FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_length_cm' AS column_name, CAST(min(product_length_cm) AS VARCHAR) AS min_value, CAST(max(product_length_cm) AS VARCHAR) AS max_value, count(DISTINCT product_length_cm) AS distinct_values, count(DISTINCT product_length_cm) = count(*) AS is_unique FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_height_cm' AS column_name, CAST(min(product_height_cm) AS VARCHAR) AS min_value, CAST(max(product_height_cm) AS VARCHAR) AS max_value, count(DISTINCT product_height_cm) AS distinct_values, count(DISTINCT product_height_cm) = count(*) AS is_unique FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_width_cm' AS column_name, CAST(min(product_width_cm) AS VARCHAR) AS min_value, CAST(max(product_width_cm) AS VARCHAR) AS max_value, count(DISTINCT product_width_cm) AS distinct_values, count(DISTINCT product_width_cm) = count(*) AS is_unique FROM products
UNION ALL
SELECT 'payments' AS table_name, 'payment_sequential' AS column_name, CAST(min(payment_sequential) AS VARCHAR) AS min_value, CAST(max(payment_sequential) AS VARCHAR) AS max_value, count(DISTINCT payment_sequential) AS distinct_values, count(DISTINCT payment_sequential) = count(*) AS is_unique FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'payment_installments' AS column_name, CAST(min(payment_installments) AS VARCHAR) AS min_value, CAST(max(payment_installments) AS VARCHAR) AS max_value, count(DISTINCT payment_installments) AS distinct_values, count(DISTINCT payment_installments) = count(*) AS is_unique FROM payments
UNION ALL
SELECT 'payments' AS table_name, 'payment_value' AS column_name, CAST(min(payment_value) AS VARCHAR) AS min_value, CAST(max(payment_value) AS VARCHAR) AS max_value, count(DISTINCT payment_value) AS distinct_values, count(DISTINCT payment_value) = count(*) AS is_unique FROM payments
UNION ALL
SELECT 'reviews' AS table_name, 'review_score' AS column_name, CAST(min(review_score) AS VARCHAR) AS min_value, CAST(max(review_score) AS VARCHAR) AS max_value, count(DISTINCT review_score) AS distinct_values, count(DISTINCT review_score) = count(*) AS is_unique FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'review_creation_date' AS column_name, strftime(min(review_creation_date), '%Y-%m-%d %H:%M:%S') AS min_value, strftime(max(review_creation_date), '%Y-%m-%d %H:%M:%S') AS max_value, count(DISTINCT review_creation_date) AS distinct_values, count(DISTINCT review_creation_date) = count(*) AS is_unique FROM reviews
UNION ALL
SELECT 'reviews' AS table_name, 'review_answer_timestamp' AS column_name, strftime(min(review_answer_timestamp), '%Y-%m-%d %H:%M:%S') AS min_value, strftime(max(review_answer_timestamp), '%Y-%m-%d %H:%M:%S') AS max_value, count(DISTINCT review_answer_timestamp) AS distinct_values, count(DISTINCT review_answer_timestamp) = count(*) AS is_unique FROM reviews
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lat' AS column_name, CAST(min(geolocation_lat) AS VARCHAR) AS min_value, CAST(max(geolocation_lat) AS VARCHAR) AS max_value, count(DISTINCT geolocation_lat) AS distinct_values, count(DISTINCT geolocation_lat) = count(*) AS is_unique FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lng' AS column_name, CAST(min(geolocation_lng) AS VARCHAR) AS min_value, CAST(max(geolocation_lng) AS VARCHAR) AS max_value, count(DISTINCT geolocation_lng) AS distinct_values, count(DISTINCT geolocation_lng) = count(*) AS is_unique FROM geolocation
