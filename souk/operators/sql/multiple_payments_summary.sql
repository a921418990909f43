-- Orders paid with several records or several methods.
WITH per AS (SELECT order_id, count(*) AS r, count(DISTINCT payment_type) AS m FROM (SELECT p.* FROM payments p WHERE p.order_id IN (SELECT order_id FROM market_orders WHERE order_status = 'delivered')) x GROUP BY 1),
s AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE r > 1) AS mr, count(*) FILTER (WHERE m > 1) AS mm,
         sum(r) AS recs, max(r) AS maxr, max(m) AS maxm
  FROM per
)
SELECT n AS orders_with_payment, mr AS orders_with_multiple_payment_records,
       (CASE WHEN (CAST((n) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((mr) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((n) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((mr) AS HUGEINT)) AS HUGEINT)) * sign(CAST((n) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((mr) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((n) AS HUGEINT))) // (2 * abs(CAST((n) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS multiple_payment_records_share, mm AS orders_with_multiple_payment_methods,
       (CASE WHEN (CAST((n) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((mm) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((n) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((mm) AS HUGEINT)) AS HUGEINT)) * sign(CAST((n) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((mm) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((n) AS HUGEINT))) // (2 * abs(CAST((n) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS multiple_payment_methods_share, (CASE WHEN (CAST((n) AS HUGEINT)) IS NULL OR (CAST((recs) AS HUGEINT)) IS NULL OR (CAST((n) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((recs) AS HUGEINT)) * sign(CAST((n) AS HUGEINT)) * CAST((2 * abs(CAST((recs) AS HUGEINT)) * 100 + abs(CAST((n) AS HUGEINT))) // (2 * abs(CAST((n) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS avg_payment_records_per_order,
       maxr AS max_payment_records_per_order, maxm AS max_payment_methods_per_order
FROM s
