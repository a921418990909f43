-- How valid delivered pairs cluster within orders.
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
), dprd AS (SELECT * FROM prd WHERE order_id IN (SELECT order_id FROM market_orders WHERE order_status = 'delivered')), k AS (SELECT order_id, count(*) AS k FROM dprd WHERE has_valid_geolocation GROUP BY 1)
SELECT coalesce(sum(k), 0) AS pairs, count(*) AS orders, count(*) FILTER (WHERE k > 1) AS multi_seller_orders,
       max(k) AS max_pairs_per_order, CAST(sum(k) AS DOUBLE) / count(*) AS mean_pairs_per_order
FROM k
