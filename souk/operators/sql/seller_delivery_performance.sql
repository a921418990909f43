-- Per seller over its delivered orders: lateness, delivery speed and review score.
WITH pairs AS (SELECT DISTINCT seller_id, order_id FROM (SELECT oi.* FROM order_items oi WHERE oi.order_id IN (SELECT order_id FROM market_orders WHERE order_status = 'delivered')) d),
o AS (SELECT o.order_id, date_diff('second', o.order_purchase_timestamp, o.order_delivered_customer_date) AS sec, (CAST(o.order_delivered_customer_date AS DATE) - CAST(o.order_estimated_delivery_date AS DATE)) AS dev FROM market_orders o WHERE o.order_status = 'delivered'),
rs AS (SELECT order_id, avg(review_score) AS score FROM reviews GROUP BY order_id),
g AS (
  SELECT seller_id, count(*) AS orders, count(sec) AS n_sec, sum(sec) AS s_sec, count(dev) AS n_dev,
         count(*) FILTER (WHERE dev > 0) AS late, count(score) AS rev, avg(score) AS a
  FROM pairs JOIN o USING (order_id) LEFT JOIN rs USING (order_id) GROUP BY 1
)
SELECT seller_id, orders, late AS late_orders, (CASE WHEN (CAST((n_dev) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((late) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((n_dev) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((late) AS HUGEINT)) AS HUGEINT)) * sign(CAST((n_dev) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((late) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((n_dev) AS HUGEINT))) // (2 * abs(CAST((n_dev) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS late_delivery_rate,
       (CASE WHEN (CAST((n_sec * 86400) AS HUGEINT)) IS NULL OR (CAST((s_sec) AS HUGEINT)) IS NULL OR (CAST((n_sec * 86400) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((s_sec) AS HUGEINT)) * sign(CAST((n_sec * 86400) AS HUGEINT)) * CAST((2 * abs(CAST((s_sec) AS HUGEINT)) * 100 + abs(CAST((n_sec * 86400) AS HUGEINT))) // (2 * abs(CAST((n_sec * 86400) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS avg_delivery_days, rev AS orders_with_review, (sign(CAST((a) AS DOUBLE)) * floor(round(abs(CAST((a) AS DOUBLE)) * 100, 9) + 0.5) / CAST(100 AS DOUBLE)) AS avg_order_review_score
FROM g
