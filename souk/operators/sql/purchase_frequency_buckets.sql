-- Buyers by number of delivered orders.
WITH per_buyer AS (
  SELECT c.customer_unique_id, count(*) AS n
  FROM market_orders o JOIN customers c USING (customer_id)
  WHERE o.order_status = 'delivered' AND c.customer_unique_id IS NOT NULL GROUP BY 1
), b AS (
  SELECT CASE WHEN n = 1 THEN '1 order' WHEN n = 2 THEN '2 orders' WHEN n = 3 THEN '3 orders' ELSE '4+ orders' END AS order_frequency,
         count(*) AS customers
  FROM per_buyer GROUP BY 1
), spine AS (
  SELECT * FROM (VALUES ('1 order', 0), ('2 orders', 1), ('3 orders', 2), ('4+ orders', 3)) t(order_frequency, pos)
), tot AS (SELECT count(*) AS total FROM per_buyer)
SELECT s.order_frequency, coalesce(b.customers, 0) AS customers, (CASE WHEN (CAST((tot.total) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((coalesce(b.customers, 0)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((tot.total) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((coalesce(b.customers, 0)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((tot.total) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((coalesce(b.customers, 0)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((tot.total) AS HUGEINT))) // (2 * abs(CAST((tot.total) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS customer_share
FROM spine s LEFT JOIN b USING (order_frequency), tot ORDER BY s.pos
