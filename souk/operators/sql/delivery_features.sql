-- Delivery time, deviation and lateness per order.
SELECT order_id, date_diff('second', o.order_purchase_timestamp, o.order_delivered_customer_date) / 86400.0 AS delivery_time_days, CAST((CAST(o.order_delivered_customer_date AS DATE) - CAST(o.order_estimated_delivery_date AS DATE)) AS INTEGER) AS delivery_deviation_days,
       (CAST(o.order_delivered_customer_date AS DATE) - CAST(o.order_estimated_delivery_date AS DATE)) > 0 AS is_late
FROM market_orders o
