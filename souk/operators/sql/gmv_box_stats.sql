-- Box statistics of delivered order value in cents, overall and by card installments.
WITH o AS (SELECT order_id FROM market_orders WHERE order_status = 'delivered'),
g AS (SELECT order_id, CAST(sum(price) * 100 AS DOUBLE) AS v FROM order_items WHERE order_id IN (SELECT order_id FROM o) GROUP BY 1),
cards AS (
  SELECT order_id, max(payment_installments) AS installments FROM payments GROUP BY 1
  HAVING count(*) = 1 AND max(payment_type) = 'credit_card' AND max(payment_installments) > 0
), x AS (
  SELECT 'all' AS order_group, v FROM g
  UNION ALL SELECT CAST(installments AS VARCHAR), v FROM cards JOIN g USING (order_id)
), q AS (
  SELECT order_group, count(*) AS orders, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3 FROM x GROUP BY 1
), w AS (SELECT x.*, q.*, v BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside FROM x JOIN q USING (order_group))
SELECT order_group, any_value(orders) AS orders, any_value(q1) / 100 AS q1, any_value(median) / 100 AS median, any_value(q3) / 100 AS q3,
       min(v) FILTER (inside) / 100 AS lower_whisker, max(v) FILTER (inside) / 100 AS upper_whisker, count(*) FILTER (NOT inside) AS outliers
FROM w GROUP BY order_group
