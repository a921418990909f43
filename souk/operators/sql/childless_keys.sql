-- Distinct parent keys (NULL as one value) no child references.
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
