-- Credit-card records of delivered orders by installment count.
WITH dp AS (SELECT * FROM (SELECT p.* FROM payments p WHERE p.order_id IN (SELECT order_id FROM market_orders WHERE order_status = 'delivered')) x WHERE payment_type = 'credit_card' AND payment_installments > 0),
g AS (SELECT payment_installments, count(*) AS r, sum(payment_value) AS v FROM dp GROUP BY 1),
t AS (SELECT count(*) AS total FROM dp)
SELECT CAST(payment_installments AS INTEGER) AS payment_installments, r AS credit_card_payment_records,
       (CASE WHEN (CAST((total) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((r) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((total) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((r) AS HUGEINT)) AS HUGEINT)) * sign(CAST((total) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((r) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((total) AS HUGEINT))) // (2 * abs(CAST((total) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS payment_record_share, CAST(v AS DECIMAL(20,2)) AS credit_card_payment_value,
       (CASE WHEN (CAST((100 * CAST((r) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((CAST((v) * 100 AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((r) AS HUGEINT)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((CAST((v) * 100 AS HUGEINT)) AS HUGEINT)) * sign(CAST((100 * CAST((r) AS HUGEINT)) AS HUGEINT)) * CAST((2 * abs(CAST((CAST((v) * 100 AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((100 * CAST((r) AS HUGEINT)) AS HUGEINT))) // (2 * abs(CAST((100 * CAST((r) AS HUGEINT)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS avg_credit_card_payment_value
FROM g, t ORDER BY payment_installments
