-- Sizes of the four samples behind the hypothesis tests.
WITH 

gd AS (SELECT DISTINCT * FROM geolocation),
gmed AS (SELECT geolocation_zip_code_prefix AS z, quantile_cont(geolocation_lat, 0.5) AS lat, quantile_cont(geolocation_lng, 0.5) AS lng
         FROM gd GROUP BY 1),
gpairs AS (SELECT geolocation_zip_code_prefix AS z, geolocation_city, geolocation_state, count(*) AS n FROM gd GROUP BY 1, 2, 3),
gmode AS (SELECT *, row_number() OVER (PARTITION BY z ORDER BY n DESC, geolocation_city ASC NULLS LAST, geolocation_state ASC NULLS LAST) AS rn FROM gpairs),
g AS (SELECT gmode.z, gmed.lat, gmed.lng, gmode.geolocation_state AS st FROM gmode LEFT JOIN gmed USING (z) WHERE rn = 1),
sp AS (
  SELECT i.order_id, i.seller_id, count(*) AS items_count, count(DISTINCT i.product_id) AS unique_products_count,
         CAST(sum(i.price) AS DECIMAL(20,2)) AS product_value, CAST(sum(i.freight_value) AS DECIMAL(20,2)) AS freight_value
  FROM order_items i GROUP BY 1, 2
), pr AS (
  SELECT sp.*, s.seller_city, s.seller_state, c.customer_city, c.customer_state,
         cg.lat AS customer_lat, cg.lng AS customer_lng, sg.lat AS seller_lat, sg.lng AS seller_lng,
         coalesce(cg.z IS NOT NULL AND sg.z IS NOT NULL AND cg.st = c.customer_state AND sg.st = s.seller_state
                  AND cg.lat BETWEEN -34 AND 6 AND cg.lng BETWEEN -74 AND -28
                  AND sg.lat BETWEEN -34 AND 6 AND sg.lng BETWEEN -74 AND -28, false) AS has_valid_geolocation
  FROM sp LEFT JOIN market_orders o USING (order_id) LEFT JOIN customers c USING (customer_id)
  LEFT JOIN sellers s USING (seller_id) LEFT JOIN g cg ON cg.z = c.customer_zip_code_prefix
  LEFT JOIN g sg ON sg.z = s.seller_zip_code_prefix
), prd AS (
  SELECT *, CASE WHEN has_valid_geolocation THEN acos(least(1.0, greatest(-1.0, (cos(customer_lat * (pi() / 180)) * cos(seller_lat * (pi() / 180)) * cos((seller_lng - customer_lng) * (pi() / 180)) + sin(customer_lat * (pi() / 180)) * sin(seller_lat * (pi() / 180)))))) * 6371.0 END AS distance_km FROM pr
), dprd AS (SELECT * FROM prd WHERE order_id IN (SELECT order_id FROM market_orders WHERE order_status = 'delivered')), 
items AS (SELECT order_id, count(*) AS n, sum(price) AS gmv, sum(freight_value) AS fr FROM order_items GROUP BY 1),
rs AS (SELECT order_id, avg(review_score) AS s FROM reviews GROUP BY 1),
f AS (
  SELECT o.order_id, c.customer_state, coalesce(i.n, 0) AS items_count, CAST(i.gmv AS DECIMAL(20,2)) AS product_gmv,
         CAST(i.fr AS DECIMAL(20,2)) AS freight_value,
         CASE WHEN i.gmv <> 0 THEN CAST(i.fr AS DOUBLE) / CAST(i.gmv AS DOUBLE) END AS freight_to_gmv_ratio,
         rs.s AS avg_review_score, date_diff('second', o.order_purchase_timestamp, o.order_delivered_customer_date) / 86400.0 AS delivery_time_days, CAST((CAST(o.order_delivered_customer_date AS DATE) - CAST(o.order_estimated_delivery_date AS DATE)) AS INTEGER) AS delivery_deviation_days
  FROM market_orders o LEFT JOIN customers c USING (customer_id) LEFT JOIN items i USING (order_id)
  LEFT JOIN rs USING (order_id) WHERE o.order_status = 'delivered'
),
og AS (SELECT order_id, bool_and(has_valid_geolocation) AS complete FROM dprd GROUP BY 1),
per AS (SELECT order_id, count(*) AS n, min(payment_type) AS t, min(payment_installments) AS i FROM payments GROUP BY 1),
inst AS (
  SELECT o.order_id FROM market_orders o JOIN per USING (order_id)
  WHERE o.order_status = 'delivered' AND per.n = 1 AND per.t = 'credit_card' AND per.i > 0
    AND o.order_id IN (SELECT order_id FROM order_items)
)
SELECT 'delivery_review' AS sample, count(*) AS rows, count(DISTINCT order_id) AS orders FROM f
  WHERE avg_review_score IS NOT NULL AND delivery_deviation_days IS NOT NULL
UNION ALL SELECT 'geo_pairs', count(*), count(DISTINCT order_id) FROM dprd WHERE has_valid_geolocation
UNION ALL SELECT 'distance_delivery', count(*), count(DISTINCT og.order_id) FROM og JOIN f USING (order_id)
  WHERE og.complete AND f.delivery_time_days IS NOT NULL
UNION ALL SELECT 'installment_orders', count(*), count(DISTINCT order_id) FROM inst
