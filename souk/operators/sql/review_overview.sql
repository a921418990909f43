-- Review coverage, scores and comment rate over delivered orders.
WITH 
rs AS (
  SELECT order_id, count(*) AS n, avg(review_score) AS score,
         coalesce(bool_or(trim(review_comment_message, ' ') <> ''), false) AS has_comment
  FROM reviews GROUP BY order_id
), d AS (
  SELECT o.order_id, o.order_purchase_timestamp, o.order_delivered_customer_date, o.order_estimated_delivery_date,
         rs.score, rs.has_comment
  FROM market_orders o LEFT JOIN rs USING (order_id) WHERE o.order_status = 'delivered'
), s AS (
  SELECT count(*) AS n, count(score) AS r, avg(score) AS a, quantile_cont(score, 0.5) AS med,
         count(*) FILTER (WHERE score >= 4) AS pos, count(*) FILTER (WHERE score <= 2) AS neg,
         count(*) FILTER (WHERE score IS NOT NULL AND has_comment) AS com
  FROM d
)
SELECT n AS delivered_orders, r AS reviewed_orders, (CASE WHEN (CAST((n) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((r) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((n) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((r) AS HUGEINT)) AS HUGEINT)) * sign(CAST((n) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((r) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((n) AS HUGEINT))) // (2 * abs(CAST((n) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS order_review_coverage,
       (sign(CAST((a) AS DOUBLE)) * floor(round(abs(CAST((a) AS DOUBLE)) * 100, 9) + 0.5) / CAST(100 AS DOUBLE)) AS avg_order_review_score, (sign(CAST((med) AS DOUBLE)) * floor(abs(CAST((med) AS DOUBLE)) * CAST(100 AS DOUBLE) + 0.5) / CAST(100 AS DOUBLE)) AS median_order_review_score,
       pos AS positive_review_orders, (CASE WHEN (CAST((r) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((pos) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((r) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((pos) AS HUGEINT)) AS HUGEINT)) * sign(CAST((r) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((pos) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((r) AS HUGEINT))) // (2 * abs(CAST((r) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS positive_review_rate,
       neg AS negative_review_orders, (CASE WHEN (CAST((r) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((neg) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((r) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((neg) AS HUGEINT)) AS HUGEINT)) * sign(CAST((r) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((neg) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((r) AS HUGEINT))) // (2 * abs(CAST((r) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS negative_review_rate,
       com AS orders_with_comment, (CASE WHEN (CAST((r) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((com) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((r) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((com) AS HUGEINT)) AS HUGEINT)) * sign(CAST((r) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((com) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((r) AS HUGEINT))) // (2 * abs(CAST((r) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS review_comment_rate
FROM s
