WITH accepted AS (
    SELECT order_id FROM market_orders WHERE customer_id IN (SELECT customer_id FROM customers)
), judged AS (
    SELECT 'market_orders' AS table_name, order_id IN (SELECT order_id FROM accepted) AS sound FROM market_orders
    UNION ALL
    SELECT 'order_items',
        order_id IN (SELECT order_id FROM accepted)
        AND product_id IN (SELECT product_id FROM products)
        AND seller_id IN (SELECT seller_id FROM sellers)
    FROM order_items
    UNION ALL
    SELECT 'payments', order_id IN (SELECT order_id FROM accepted) FROM payments
    UNION ALL
    SELECT 'reviews', order_id IN (SELECT order_id FROM accepted) FROM reviews
)
SELECT t.table_name, count(*) FILTER (sound) AS accepted_rows, count(table_name) - count(*) FILTER (sound) AS quarantined_rows
FROM (VALUES ('market_orders'), ('order_items'), ('payments'), ('reviews')) t(table_name)
LEFT JOIN judged USING (table_name)
GROUP BY ALL
