-- Payment records reduced to one row per order.
SELECT order_id, count(*) AS payment_records_count, count(DISTINCT payment_type) AS payment_methods_count,
       CAST(sum(payment_value) AS DECIMAL(20,2)) AS total_payment_value
FROM payments GROUP BY order_id
