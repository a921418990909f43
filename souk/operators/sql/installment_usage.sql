-- Card orders paying in installments and their mean product value.
WITH per AS (
  SELECT order_id,
         bool_or(payment_type = 'credit_card' AND payment_installments > 0) AS card,
         bool_or(payment_type = 'credit_card' AND payment_installments > 1) AS inst
  FROM (SELECT p.* FROM payments p WHERE p.order_id IN (SELECT order_id FROM market_orders WHERE order_status = 'delivered')) x GROUP BY 1
), g AS (SELECT order_id, sum(price) AS gmv FROM order_items GROUP BY 1),
o AS (SELECT per.*, g.gmv FROM per JOIN g USING (order_id) WHERE card),
s AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE inst) AS i,
         sum(gmv) FILTER (WHERE NOT inst) AS gn, sum(gmv) FILTER (WHERE inst) AS gi
  FROM o
)
SELECT n AS credit_card_orders, i AS installment_orders, (CASE WHEN (CAST((n) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((i) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((n) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((i) AS HUGEINT)) AS HUGEINT)) * sign(CAST((n) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((i) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((n) AS HUGEINT))) // (2 * abs(CAST((n) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS installment_order_share,
       (CASE WHEN (CAST((100 * CAST((n - i) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((CAST((gn) * 100 AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((n - i) AS HUGEINT)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((CAST((gn) * 100 AS HUGEINT)) AS HUGEINT)) * sign(CAST((100 * CAST((n - i) AS HUGEINT)) AS HUGEINT)) * CAST((2 * abs(CAST((CAST((gn) * 100 AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((100 * CAST((n - i) AS HUGEINT)) AS HUGEINT))) // (2 * abs(CAST((100 * CAST((n - i) AS HUGEINT)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS avg_product_value_non_installment_orders,
       (CASE WHEN (CAST((100 * CAST((i) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((CAST((gi) * 100 AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((i) AS HUGEINT)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((CAST((gi) * 100 AS HUGEINT)) AS HUGEINT)) * sign(CAST((100 * CAST((i) AS HUGEINT)) AS HUGEINT)) * CAST((2 * abs(CAST((CAST((gi) * 100 AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((100 * CAST((i) AS HUGEINT)) AS HUGEINT))) // (2 * abs(CAST((100 * CAST((i) AS HUGEINT)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS avg_product_value_installment_orders
FROM s
