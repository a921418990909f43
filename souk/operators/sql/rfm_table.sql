-- Recency, frequency and monetary value per buyer over delivered orders.
WITH items AS (SELECT order_id, sum(price) AS gmv FROM order_items GROUP BY order_id),
d AS (
  SELECT c.customer_unique_id, CAST(o.order_purchase_timestamp AS DATE) AS dt, i.gmv
  FROM market_orders o JOIN customers c USING (customer_id) LEFT JOIN items i USING (order_id)
  WHERE o.order_status = 'delivered'
), ref AS (SELECT max(dt) + 1 AS r FROM d)
SELECT customer_unique_id, CAST(ref.r - max(dt) AS INTEGER) AS recency_days, count(*) AS frequency,
       CAST(sum(gmv) AS DECIMAL(20,2)) AS monetary
FROM d, ref GROUP BY customer_unique_id, ref.r
