-- Review scores of reviewed delivered orders by timeliness.
WITH 
rs AS (
  SELECT order_id, count(*) AS n, avg(review_score) AS score,
         coalesce(bool_or(trim(review_comment_message, ' ') <> ''), false) AS has_comment
  FROM reviews GROUP BY order_id
), d AS (
  SELECT o.order_id, o.order_purchase_timestamp, o.order_delivered_customer_date, o.order_estimated_delivery_date,
         rs.score, rs.has_comment
  FROM market_orders o LEFT JOIN rs USING (order_id) WHERE o.order_status = 'delivered'
), x AS (
  SELECT score, CAST(order_delivered_customer_date AS DATE) - CAST(order_estimated_delivery_date AS DATE) AS dev
  FROM d WHERE score IS NOT NULL
), g AS (
  SELECT CASE WHEN dev < 0 THEN 'early' WHEN dev = 0 THEN 'on estimated date' WHEN dev <= 3 THEN '1-3 days late'
              WHEN dev <= 7 THEN '4-7 days late' ELSE '8+ days late' END AS delivery_group,
         count(*) AS r, sum(dev) AS s_dev, avg(score) AS a,
         count(*) FILTER (WHERE score >= 4) AS pos, count(*) FILTER (WHERE score <= 2) AS neg
  FROM x WHERE dev IS NOT NULL GROUP BY 1
)
SELECT delivery_group, r AS reviewed_orders, (CASE WHEN (CAST((r) AS HUGEINT)) IS NULL OR (CAST((s_dev) AS HUGEINT)) IS NULL OR (CAST((r) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((s_dev) AS HUGEINT)) * sign(CAST((r) AS HUGEINT)) * CAST((2 * abs(CAST((s_dev) AS HUGEINT)) * 100 + abs(CAST((r) AS HUGEINT))) // (2 * abs(CAST((r) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS avg_delivery_deviation_days,
       (sign(CAST((a) AS DOUBLE)) * floor(round(abs(CAST((a) AS DOUBLE)) * 100, 9) + 0.5) / CAST(100 AS DOUBLE)) AS avg_order_review_score, (CASE WHEN (CAST((r) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((pos) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((r) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((pos) AS HUGEINT)) AS HUGEINT)) * sign(CAST((r) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((pos) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((r) AS HUGEINT))) // (2 * abs(CAST((r) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS positive_review_rate, (CASE WHEN (CAST((r) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((neg) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((r) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((neg) AS HUGEINT)) AS HUGEINT)) * sign(CAST((r) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((neg) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((r) AS HUGEINT))) // (2 * abs(CAST((r) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS negative_review_rate
FROM g
