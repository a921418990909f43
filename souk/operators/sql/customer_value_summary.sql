-- One row over buyers of delivered orders.
WITH items AS (SELECT order_id, count(*) AS n, sum(price) AS gmv FROM order_items GROUP BY 1),
pays AS (SELECT order_id, sum(payment_value) AS v FROM payments GROUP BY 1),
b AS (
  SELECT c.customer_unique_id, count(*) AS orders, sum(i.n) AS items, sum(i.gmv) AS gmv, sum(p.v) AS paid
  FROM market_orders o JOIN customers c USING (customer_id) LEFT JOIN items i USING (order_id) LEFT JOIN pays p USING (order_id)
  WHERE o.order_status = 'delivered' GROUP BY 1
), s AS (
  SELECT count(*) AS customers, quantile_cont(CAST(orders AS DOUBLE), 0.5) AS mo, sum(items) AS si, count(items) AS ni,
         sum(gmv) AS sg, count(gmv) AS ng, quantile_cont(CAST(gmv * 100 AS DOUBLE), 0.5) AS mg, sum(paid) AS sp, count(paid) AS np
  FROM b
)
SELECT customers, (sign(CAST((mo) AS DOUBLE)) * floor(abs(CAST((mo) AS DOUBLE)) * CAST(100 AS DOUBLE) + 0.5) / CAST(100 AS DOUBLE)) AS median_orders_per_customer, (CASE WHEN (CAST((ni) AS HUGEINT)) IS NULL OR (CAST((si) AS HUGEINT)) IS NULL OR (CAST((ni) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((si) AS HUGEINT)) * sign(CAST((ni) AS HUGEINT)) * CAST((2 * abs(CAST((si) AS HUGEINT)) * 100 + abs(CAST((ni) AS HUGEINT))) // (2 * abs(CAST((ni) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS avg_items_per_customer,
       (CASE WHEN (CAST((100 * CAST((ng) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((CAST((sg) * 100 AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((ng) AS HUGEINT)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((CAST((sg) * 100 AS HUGEINT)) AS HUGEINT)) * sign(CAST((100 * CAST((ng) AS HUGEINT)) AS HUGEINT)) * CAST((2 * abs(CAST((CAST((sg) * 100 AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((100 * CAST((ng) AS HUGEINT)) AS HUGEINT))) // (2 * abs(CAST((100 * CAST((ng) AS HUGEINT)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS avg_customer_gmv, (sign(CAST((mg) AS DOUBLE)) * floor(abs(CAST((mg) AS DOUBLE)) + 0.5) / 100.0::DOUBLE) AS median_customer_gmv,
       (CASE WHEN (CAST((100 * CAST((np) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((CAST((sp) * 100 AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((np) AS HUGEINT)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((CAST((sp) * 100 AS HUGEINT)) AS HUGEINT)) * sign(CAST((100 * CAST((np) AS HUGEINT)) AS HUGEINT)) * CAST((2 * abs(CAST((CAST((sp) * 100 AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((100 * CAST((np) AS HUGEINT)) AS HUGEINT))) // (2 * abs(CAST((100 * CAST((np) AS HUGEINT)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS avg_customer_payment_value
FROM s
