-- Use and value of each payment method over delivered orders.
WITH dp AS (SELECT p.* FROM payments p WHERE p.order_id IN (SELECT order_id FROM market_orders WHERE order_status = 'delivered')),
g AS (SELECT payment_type, count(DISTINCT order_id) AS o, sum(payment_value) AS v FROM dp GROUP BY 1),
t AS (SELECT count(DISTINCT order_id) AS orders, sum(payment_value) AS value FROM dp)
SELECT payment_type, o AS orders_using_method, (CASE WHEN (CAST((orders) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((o) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((orders) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((o) AS HUGEINT)) AS HUGEINT)) * sign(CAST((orders) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((o) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((orders) AS HUGEINT))) // (2 * abs(CAST((orders) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS order_usage_share,
       CAST(v AS DECIMAL(20,2)) AS payment_value, (CASE WHEN (CAST((CAST((value) * 100 AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((v) * 100 AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((CAST((value) * 100 AS HUGEINT)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((v) * 100 AS HUGEINT)) AS HUGEINT)) * sign(CAST((CAST((value) * 100 AS HUGEINT)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((v) * 100 AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((CAST((value) * 100 AS HUGEINT)) AS HUGEINT))) // (2 * abs(CAST((CAST((value) * 100 AS HUGEINT)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS payment_value_share,
       (CASE WHEN (CAST((100 * CAST((o) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((CAST((v) * 100 AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((o) AS HUGEINT)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((CAST((v) * 100 AS HUGEINT)) AS HUGEINT)) * sign(CAST((100 * CAST((o) AS HUGEINT)) AS HUGEINT)) * CAST((2 * abs(CAST((CAST((v) * 100 AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((100 * CAST((o) AS HUGEINT)) AS HUGEINT))) // (2 * abs(CAST((100 * CAST((o) AS HUGEINT)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS avg_method_value_per_order_using_method
FROM g, t ORDER BY v DESC NULLS LAST, payment_type
