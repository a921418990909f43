-- Monthly delivery speed and lateness.

WITH d AS (
  SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month, date_diff('second', o.order_purchase_timestamp, o.order_delivered_customer_date) AS sec, (CAST(o.order_delivered_customer_date AS DATE) - CAST(o.order_estimated_delivery_date AS DATE)) AS dev
  FROM market_orders o  WHERE o.order_status = 'delivered'
), s AS (
  SELECT month, count(*) AS n, count(sec) AS n_sec, sum(sec) AS s_sec,
         quantile_cont(CAST(sec AS DOUBLE), 0.5) AS med, quantile_cont(CAST(sec AS DOUBLE), 0.9) AS p90,
         count(dev) AS n_dev, count(*) FILTER (WHERE dev > 0) AS late, sum(dev) AS s_dev
  FROM d GROUP BY 1
)
SELECT month, n AS delivered_orders, (CASE WHEN (CAST((n_sec * 86400) AS HUGEINT)) IS NULL OR (CAST((s_sec) AS HUGEINT)) IS NULL OR (CAST((n_sec * 86400) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((s_sec) AS HUGEINT)) * sign(CAST((n_sec * 86400) AS HUGEINT)) * CAST((2 * abs(CAST((s_sec) AS HUGEINT)) * 100 + abs(CAST((n_sec * 86400) AS HUGEINT))) // (2 * abs(CAST((n_sec * 86400) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS avg_delivery_days,
       (sign(CAST((med / 86400.0) AS DOUBLE)) * floor(round(abs(CAST((med / 86400.0) AS DOUBLE)) * 100, 9) + 0.5) / CAST(100 AS DOUBLE)) AS median_delivery_days, (sign(CAST((p90 / 86400.0) AS DOUBLE)) * floor(round(abs(CAST((p90 / 86400.0) AS DOUBLE)) * 100, 9) + 0.5) / CAST(100 AS DOUBLE)) AS p90_delivery_days,
       late AS late_orders, (CASE WHEN (CAST((n_dev) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((late) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((n_dev) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((late) AS HUGEINT)) AS HUGEINT)) * sign(CAST((n_dev) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((late) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((n_dev) AS HUGEINT))) // (2 * abs(CAST((n_dev) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS late_delivery_rate, (CASE WHEN (CAST((n_dev) AS HUGEINT)) IS NULL OR (CAST((s_dev) AS HUGEINT)) IS NULL OR (CAST((n_dev) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((s_dev) AS HUGEINT)) * sign(CAST((n_dev) AS HUGEINT)) * CAST((2 * abs(CAST((s_dev) AS HUGEINT)) * 100 + abs(CAST((n_dev) AS HUGEINT))) // (2 * abs(CAST((n_dev) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS avg_delivery_deviation_days
FROM s ORDER BY month
