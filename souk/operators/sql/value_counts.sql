-- Frequency tables of status, payment type, score, installments and items per order.
SELECT 'order_status' AS attribute, order_status AS value, count(*) AS frequency FROM market_orders WHERE order_status IS NOT NULL GROUP BY 2
UNION ALL SELECT 'payment_type', payment_type, count(*) FROM payments WHERE payment_type IS NOT NULL GROUP BY 2
UNION ALL SELECT 'review_score', CAST(review_score AS VARCHAR), count(*) FROM reviews WHERE review_score IS NOT NULL GROUP BY 2
UNION ALL SELECT 'payment_installments', CAST(payment_installments AS VARCHAR), count(*) FROM payments WHERE payment_installments IS NOT NULL GROUP BY 2
UNION ALL SELECT 'items_per_order', CAST(n AS VARCHAR), count(*) FROM (SELECT order_id, count(*) AS n FROM order_items GROUP BY 1) GROUP BY 2
