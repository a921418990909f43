-- Delivered orders and GMV by primary payment method (largest summed value, ties by name).
WITH bt AS (SELECT order_id, payment_type, sum(payment_value) AS v FROM (SELECT p.* FROM payments p WHERE p.order_id IN (SELECT order_id FROM market_orders WHERE order_status = 'delivered')) x GROUP BY 1, 2),
pr AS (
  SELECT order_id, payment_type AS primary_payment_type,
         row_number() OVER (PARTITION BY order_id ORDER BY v DESC, payment_type) AS rn
  FROM bt
), g AS (SELECT order_id, sum(price) AS gmv FROM order_items GROUP BY 1),
s AS (SELECT primary_payment_type, count(*) AS orders, sum(gmv) AS gmv FROM pr JOIN g USING (order_id) WHERE rn = 1 GROUP BY 1)
SELECT primary_payment_type, orders, CAST(gmv AS DECIMAL(20,2)) AS product_gmv, (CASE WHEN (CAST((100 * CAST((orders) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((CAST((gmv) * 100 AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((orders) AS HUGEINT)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((CAST((gmv) * 100 AS HUGEINT)) AS HUGEINT)) * sign(CAST((100 * CAST((orders) AS HUGEINT)) AS HUGEINT)) * CAST((2 * abs(CAST((CAST((gmv) * 100 AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((100 * CAST((orders) AS HUGEINT)) AS HUGEINT))) // (2 * abs(CAST((100 * CAST((orders) AS HUGEINT)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS aov
FROM s ORDER BY gmv DESC NULLS LAST, primary_payment_type
