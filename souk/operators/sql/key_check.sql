-- Health of each declared key.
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
