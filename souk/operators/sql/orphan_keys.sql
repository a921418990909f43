-- Distinct child keys (NULL as one value) absent from the parent.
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
