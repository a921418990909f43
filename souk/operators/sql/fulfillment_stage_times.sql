-- Mean and median duration of approval, handover to carrier and carrier transit.
WITH d AS (
  SELECT CASE WHEN date_diff('second', order_purchase_timestamp, order_approved_at) >= 0 THEN date_diff('second', order_purchase_timestamp, order_approved_at) END AS a,
         CASE WHEN date_diff('second', order_approved_at, order_delivered_carrier_date) >= 0 THEN date_diff('second', order_approved_at, order_delivered_carrier_date) END AS c,
         CASE WHEN date_diff('second', order_delivered_carrier_date, order_delivered_customer_date) >= 0 THEN date_diff('second', order_delivered_carrier_date, order_delivered_customer_date) END AS t
  FROM market_orders WHERE order_status = 'delivered'
), s AS (
  SELECT sum(a) AS sa, count(a) AS na, quantile_cont(CAST(a AS DOUBLE), 0.5) AS ma,
         sum(c) AS sc, count(c) AS nc, quantile_cont(CAST(c AS DOUBLE), 0.5) AS mc,
         sum(t) AS st, count(t) AS nt, quantile_cont(CAST(t AS DOUBLE), 0.5) AS mt FROM d
)
SELECT (CASE WHEN (CAST((na * 3600) AS HUGEINT)) IS NULL OR (CAST((sa) AS HUGEINT)) IS NULL OR (CAST((na * 3600) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((sa) AS HUGEINT)) * sign(CAST((na * 3600) AS HUGEINT)) * CAST((2 * abs(CAST((sa) AS HUGEINT)) * 100 + abs(CAST((na * 3600) AS HUGEINT))) // (2 * abs(CAST((na * 3600) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS avg_approval_time_hours, (sign(CAST((ma / 3600.0) AS DOUBLE)) * floor(abs(CAST((ma / 3600.0) AS DOUBLE)) * CAST(100 AS DOUBLE) + 0.5) / CAST(100 AS DOUBLE)) AS median_approval_time_hours,
       (CASE WHEN (CAST((nc * 86400) AS HUGEINT)) IS NULL OR (CAST((sc) AS HUGEINT)) IS NULL OR (CAST((nc * 86400) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((sc) AS HUGEINT)) * sign(CAST((nc * 86400) AS HUGEINT)) * CAST((2 * abs(CAST((sc) AS HUGEINT)) * 100 + abs(CAST((nc * 86400) AS HUGEINT))) // (2 * abs(CAST((nc * 86400) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS avg_approved_to_carrier_days, (sign(CAST((mc / 86400.0) AS DOUBLE)) * floor(abs(CAST((mc / 86400.0) AS DOUBLE)) * CAST(100 AS DOUBLE) + 0.5) / CAST(100 AS DOUBLE)) AS median_approved_to_carrier_days,
       (CASE WHEN (CAST((nt * 86400) AS HUGEINT)) IS NULL OR (CAST((st) AS HUGEINT)) IS NULL OR (CAST((nt * 86400) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((st) AS HUGEINT)) * sign(CAST((nt * 86400) AS HUGEINT)) * CAST((2 * abs(CAST((st) AS HUGEINT)) * 100 + abs(CAST((nt * 86400) AS HUGEINT))) // (2 * abs(CAST((nt * 86400) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS avg_carrier_to_customer_days, (sign(CAST((mt / 86400.0) AS DOUBLE)) * floor(abs(CAST((mt / 86400.0) AS DOUBLE)) * CAST(100 AS DOUBLE) + 0.5) / CAST(100 AS DOUBLE)) AS median_carrier_to_customer_days
FROM s
