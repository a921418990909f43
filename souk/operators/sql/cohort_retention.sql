-- Zero-filled monthly cohort triangle.
WITH 
bm AS (
  SELECT DISTINCT c.customer_unique_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month
  FROM market_orders o JOIN customers c USING (customer_id)
  WHERE o.order_status = 'delivered' AND c.customer_unique_id IS NOT NULL
), bmf AS (
  SELECT *, min(month) OVER (PARTITION BY customer_unique_id) AS first_month FROM bm
), sizes AS (
  SELECT first_month AS cohort_month, count(*) AS cohort_size FROM bmf WHERE month = first_month GROUP BY 1
), act AS (
  SELECT first_month AS cohort_month, CAST(date_diff('month', first_month, month) AS INTEGER) AS month_number, count(*) AS a
  FROM bmf GROUP BY 1, 2
), last AS (SELECT max(month) AS lm FROM bmf),
spine AS (
  SELECT s.cohort_month, s.cohort_size, CAST(k AS INTEGER) AS month_number
  FROM sizes s, last, range(0, date_diff('month', s.cohort_month, last.lm) + 1) r(k)
)
SELECT sp.cohort_month, sp.month_number, sp.cohort_size, coalesce(a.a, 0) AS active_customers,
       (CASE WHEN (CAST((sp.cohort_size) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((coalesce(a.a, 0)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((sp.cohort_size) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((coalesce(a.a, 0)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((sp.cohort_size) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((coalesce(a.a, 0)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((sp.cohort_size) AS HUGEINT))) // (2 * abs(CAST((sp.cohort_size) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS retention_rate
FROM spine sp LEFT JOIN act a USING (cohort_month, month_number)
ORDER BY 1, 2
