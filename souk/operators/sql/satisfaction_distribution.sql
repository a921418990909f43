-- Reviewed delivered orders in negative, neutral/mixed and positive groups.
WITH 
rs AS (
  SELECT order_id, count(*) AS n, avg(review_score) AS score,
         coalesce(bool_or(trim(review_comment_message, ' ') <> ''), false) AS has_comment
  FROM reviews GROUP BY order_id
), d AS (
  SELECT o.order_id, o.order_purchase_timestamp, o.order_delivered_customer_date, o.order_estimated_delivery_date,
         rs.score, rs.has_comment
  FROM market_orders o LEFT JOIN rs USING (order_id) WHERE o.order_status = 'delivered'
), g AS (
  SELECT CASE WHEN score <= 2 THEN 'negative' WHEN score >= 4 THEN 'positive' ELSE 'neutral/mixed' END AS satisfaction_group,
         count(*) AS r, avg(score) AS a, count(*) FILTER (WHERE has_comment) AS com
  FROM d WHERE score IS NOT NULL GROUP BY 1
), t AS (SELECT sum(r) AS total FROM g)
SELECT satisfaction_group, r AS reviewed_orders, (CASE WHEN (CAST((total) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((r) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((total) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((r) AS HUGEINT)) AS HUGEINT)) * sign(CAST((total) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((r) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((total) AS HUGEINT))) // (2 * abs(CAST((total) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS reviewed_order_share,
       (sign(CAST((a) AS DOUBLE)) * floor(round(abs(CAST((a) AS DOUBLE)) * 100, 9) + 0.5) / CAST(100 AS DOUBLE)) AS avg_order_review_score, com AS orders_with_comment, (CASE WHEN (CAST((r) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((com) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((r) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((com) AS HUGEINT)) AS HUGEINT)) * sign(CAST((r) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((com) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((r) AS HUGEINT))) // (2 * abs(CAST((r) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS review_comment_rate
FROM g, t ORDER BY CASE satisfaction_group WHEN 'negative' THEN 0 WHEN 'neutral/mixed' THEN 1 ELSE 2 END
