-- Every order's charges against its payments.
WITH c AS (SELECT order_id, sum(price + freight_value) AS charged FROM order_items GROUP BY 1),
p AS (SELECT order_id, sum(payment_value) AS paid FROM payments GROUP BY 1),
a AS (
  SELECT coalesce(o.order_id, c.order_id, p.order_id) AS order_id, o.order_status, c.charged AS c, p.paid AS p
  FROM market_orders o FULL JOIN c ON c.order_id = o.order_id FULL JOIN p ON p.order_id = coalesce(o.order_id, c.order_id)
)
SELECT order_id, order_status,
       CAST(coalesce(c, 0) AS DECIMAL(20,2)) AS charged, CAST(coalesce(p, 0) AS DECIMAL(20,2)) AS paid,
       CAST(coalesce(p, 0) - coalesce(c, 0) AS DECIMAL(20,2)) AS difference,
       CASE WHEN c IS NULL THEN 'no items' WHEN p IS NULL THEN 'no payment' WHEN p = c THEN 'matched'
            WHEN p > c THEN 'overpaid' ELSE 'underpaid' END AS outcome
FROM a
