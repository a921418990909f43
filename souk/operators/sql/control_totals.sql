-- Independent control totals over delivered orders.
WITH d AS (SELECT order_id, customer_id FROM market_orders WHERE order_status = 'delivered'),
pb AS (SELECT c.customer_unique_id, count(*) AS n FROM d JOIN customers c USING (customer_id)
       WHERE c.customer_unique_id IS NOT NULL GROUP BY 1)
SELECT (SELECT count(*) FROM d) AS delivered_orders,
       (SELECT count(*) FROM pb) AS delivered_customers,
       (SELECT count(*) FROM pb WHERE n > 1) AS repeat_customers,
       (SELECT count(*) FROM order_items WHERE order_id IN (SELECT order_id FROM d)) AS items_sold,
       (SELECT CAST(coalesce(sum(price), 0) AS DECIMAL(20,2)) FROM order_items WHERE order_id IN (SELECT order_id FROM d)) AS product_gmv,
       (SELECT CAST(coalesce(sum(payment_value), 0) AS DECIMAL(20,2)) FROM payments WHERE order_id IN (SELECT order_id FROM d)) AS total_payment_value
