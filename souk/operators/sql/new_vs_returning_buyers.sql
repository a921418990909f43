-- Monthly active buyers split into new and returning.
WITH 
bm AS (
  SELECT DISTINCT c.customer_unique_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month
  FROM market_orders o JOIN customers c USING (customer_id)
  WHERE o.order_status = 'delivered' AND c.customer_unique_id IS NOT NULL
), bmf AS (
  SELECT *, min(month) OVER (PARTITION BY customer_unique_id) AS first_month FROM bm
), g AS (
  SELECT month, count(*) AS a, count(*) FILTER (WHERE month = first_month) AS nw FROM bmf GROUP BY month
)
SELECT month, a AS monthly_active_buyers, nw AS new_buyers, a - nw AS returning_buyers,
       (CASE WHEN (CAST((a) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((nw) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((a) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((nw) AS HUGEINT)) AS HUGEINT)) * sign(CAST((a) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((nw) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((a) AS HUGEINT))) // (2 * abs(CAST((a) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS new_buyer_share, (CASE WHEN (CAST((a) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((a - nw) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((a) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((a - nw) AS HUGEINT)) AS HUGEINT)) * sign(CAST((a) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((a - nw) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((a) AS HUGEINT))) // (2 * abs(CAST((a) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS returning_buyer_share
FROM g ORDER BY month
