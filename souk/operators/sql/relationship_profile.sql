-- Child rows and matched keys per relationship, NULL keys dropped.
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
