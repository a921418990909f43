-- Child rows with a non-NULL foreign key and no parent.
SELECT 'orders_to_customers' AS relationship, count(*) AS unmatched_rows FROM market_orders
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'items_to_orders', count(*) FROM order_items
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM market_orders WHERE order_id IS NOT NULL)
UNION ALL SELECT 'items_to_products', count(*) FROM order_items
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
UNION ALL SELECT 'items_to_sellers', count(*) FROM order_items
WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL)
