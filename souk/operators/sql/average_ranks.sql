-- Average ranks of delivery time over delivered orders.
WITH 
items AS (SELECT order_id, count(*) AS n, sum(price) AS gmv, sum(freight_value) AS fr FROM order_items GROUP BY 1),
rs AS (SELECT order_id, avg(review_score) AS s FROM reviews GROUP BY 1),
f AS (
  SELECT o.order_id, c.customer_state, coalesce(i.n, 0) AS items_count, CAST(i.gmv AS DECIMAL(20,2)) AS product_gmv,
         CAST(i.fr AS DECIMAL(20,2)) AS freight_value,
         CASE WHEN i.gmv <> 0 THEN CAST(i.fr AS DOUBLE) / CAST(i.gmv AS DOUBLE) END AS freight_to_gmv_ratio,
         rs.s AS avg_review_score, date_diff('second', o.order_purchase_timestamp, o.order_delivered_customer_date) / 86400.0 AS delivery_time_days, CAST((CAST(o.order_delivered_customer_date AS DATE) - CAST(o.order_estimated_delivery_date AS DATE)) AS INTEGER) AS delivery_deviation_days
  FROM market_orders o LEFT JOIN customers c USING (customer_id) LEFT JOIN items i USING (order_id)
  LEFT JOIN rs USING (order_id) WHERE o.order_status = 'delivered'
)
SELECT order_id, delivery_time_days,
       rank() OVER (ORDER BY delivery_time_days) + (count(*) OVER (PARTITION BY delivery_time_days) - 1) / 2.0 AS rank
FROM f WHERE delivery_time_days IS NOT NULL
