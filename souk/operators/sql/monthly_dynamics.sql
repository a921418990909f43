-- Gap-filled monthly series with month-over-month growth.
WITH items AS (
  SELECT order_id, count(*) AS items_count, sum(price) AS gmv FROM order_items GROUP BY order_id
), pays AS (
  SELECT order_id, sum(payment_value) AS paid FROM payments GROUP BY order_id
), counts AS (
  SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month, count(*) AS total_orders,
         count(*) FILTER (WHERE o.order_status = 'canceled') AS canceled_orders
  FROM market_orders o GROUP BY 1
), sales AS (
  SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month, count(*) AS delivered_orders, count(DISTINCT c.customer_unique_id) AS buyers,
         sum(i.items_count) AS items_sold, sum(i.gmv) AS gmv, sum(p.paid) AS paid
  FROM market_orders o LEFT JOIN customers c USING (customer_id)
  LEFT JOIN items i USING (order_id) LEFT JOIN pays p USING (order_id)
  WHERE o.order_status = 'delivered' GROUP BY 1
), cal AS (
  SELECT CAST(m AS DATE) AS month
  FROM (SELECT min(month) AS lo, max(month) AS hi FROM counts) b,
       generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 MONTH) g(m)
), filled AS (
  SELECT cal.month,
         coalesce(c.total_orders, 0) AS total_orders, coalesce(s.delivered_orders, 0) AS delivered_orders,
         coalesce(c.canceled_orders, 0) AS canceled_orders, coalesce(s.buyers, 0) AS monthly_active_buyers,
         coalesce(s.items_sold, 0) AS items_sold, coalesce(s.gmv, 0) AS product_gmv, coalesce(s.paid, 0) AS total_payment_value
  FROM cal LEFT JOIN counts c USING (month) LEFT JOIN sales s USING (month)
), lagged AS (
  SELECT *, lag(delivered_orders) OVER w AS p_d, lag(product_gmv) OVER w AS p_g,
         lag(monthly_active_buyers) OVER w AS p_b
  FROM filled WINDOW w AS (ORDER BY month)
)
SELECT month, total_orders, delivered_orders, (CASE WHEN (CAST((total_orders) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((delivered_orders) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((total_orders) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((delivered_orders) AS HUGEINT)) AS HUGEINT)) * sign(CAST((total_orders) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((delivered_orders) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((total_orders) AS HUGEINT))) // (2 * abs(CAST((total_orders) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS delivered_rate,
       canceled_orders, (CASE WHEN (CAST((total_orders) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((canceled_orders) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((total_orders) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((canceled_orders) AS HUGEINT)) AS HUGEINT)) * sign(CAST((total_orders) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((canceled_orders) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((total_orders) AS HUGEINT))) // (2 * abs(CAST((total_orders) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS cancellation_rate,
       monthly_active_buyers, items_sold, (CASE WHEN (CAST((delivered_orders) AS HUGEINT)) IS NULL OR (CAST((items_sold) AS HUGEINT)) IS NULL OR (CAST((delivered_orders) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((items_sold) AS HUGEINT)) * sign(CAST((delivered_orders) AS HUGEINT)) * CAST((2 * abs(CAST((items_sold) AS HUGEINT)) * 100 + abs(CAST((delivered_orders) AS HUGEINT))) // (2 * abs(CAST((delivered_orders) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS avg_items_per_order,
       CAST(product_gmv AS DECIMAL(20,2)) AS product_gmv, CAST(total_payment_value AS DECIMAL(20,2)) AS total_payment_value,
       (CASE WHEN (CAST((100 * CAST((delivered_orders) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((CAST((product_gmv) * 100 AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((delivered_orders) AS HUGEINT)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((CAST((product_gmv) * 100 AS HUGEINT)) AS HUGEINT)) * sign(CAST((100 * CAST((delivered_orders) AS HUGEINT)) AS HUGEINT)) * CAST((2 * abs(CAST((CAST((product_gmv) * 100 AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((100 * CAST((delivered_orders) AS HUGEINT)) AS HUGEINT))) // (2 * abs(CAST((100 * CAST((delivered_orders) AS HUGEINT)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS aov,
       (CASE WHEN (CAST((p_d) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((delivered_orders - p_d) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((p_d) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((delivered_orders - p_d) AS HUGEINT)) AS HUGEINT)) * sign(CAST((p_d) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((delivered_orders - p_d) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((p_d) AS HUGEINT))) // (2 * abs(CAST((p_d) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS delivered_orders_mom_growth,
       (CASE WHEN (CAST((CAST((p_g) * 100 AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((product_gmv - p_g) * 100 AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((CAST((p_g) * 100 AS HUGEINT)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((product_gmv - p_g) * 100 AS HUGEINT)) AS HUGEINT)) * sign(CAST((CAST((p_g) * 100 AS HUGEINT)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((product_gmv - p_g) * 100 AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((CAST((p_g) * 100 AS HUGEINT)) AS HUGEINT))) // (2 * abs(CAST((CAST((p_g) * 100 AS HUGEINT)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS gmv_mom_growth,
       (CASE WHEN (CAST((p_b) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((monthly_active_buyers - p_b) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((p_b) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((monthly_active_buyers - p_b) AS HUGEINT)) AS HUGEINT)) * sign(CAST((p_b) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((monthly_active_buyers - p_b) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((p_b) AS HUGEINT))) // (2 * abs(CAST((p_b) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS buyers_mom_growth
FROM lagged ORDER BY month
