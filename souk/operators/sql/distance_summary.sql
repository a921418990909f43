-- Distance statistics over delivered pairs with both points.
WITH 

gd AS (SELECT DISTINCT * FROM geolocation),
gmed AS (SELECT geolocation_zip_code_prefix AS z, quantile_cont(geolocation_lat, 0.5) AS lat, quantile_cont(geolocation_lng, 0.5) AS lng
         FROM gd GROUP BY 1),
gpairs AS (SELECT geolocation_zip_code_prefix AS z, geolocation_city, geolocation_state, count(*) AS n FROM gd GROUP BY 1, 2, 3),
gmode AS (SELECT *, row_number() OVER (PARTITION BY z ORDER BY n DESC, geolocation_city ASC NULLS LAST, geolocation_state ASC NULLS LAST) AS rn FROM gpairs),
g AS (SELECT gmode.z, gmed.lat, gmed.lng, gmode.geolocation_state AS st FROM gmode LEFT JOIN gmed USING (z) WHERE rn = 1),
pp AS (
  SELECT DISTINCT i.order_id, i.seller_id FROM order_items i
  WHERE i.order_id IN (SELECT order_id FROM market_orders WHERE order_status = 'delivered')
), ppz AS (
  SELECT pp.*, cg.lat AS clat, cg.lng AS clng, sg.lat AS slat, sg.lng AS slng,
         cg.z IS NOT NULL AND sg.z IS NOT NULL AS both_found
  FROM pp LEFT JOIN (SELECT o.order_id, c.customer_zip_code_prefix FROM market_orders o JOIN customers c USING (customer_id)) oc USING (order_id)
  LEFT JOIN sellers s USING (seller_id)
  LEFT JOIN g cg ON cg.z = oc.customer_zip_code_prefix LEFT JOIN g sg ON sg.z = s.seller_zip_code_prefix
), d AS (SELECT acos(least(1.0, greatest(-1.0, (cos(clat * (pi() / 180)) * cos(slat * (pi() / 180)) * cos((slng - clng) * (pi() / 180)) + sin(clat * (pi() / 180)) * sin(slat * (pi() / 180)))))) * 6371.0 AS km FROM ppz WHERE both_found),
s AS (SELECT count(*) AS n, avg(km) AS a, quantile_cont(km, 0.5) AS med, quantile_cont(km, 0.9) AS p90, max(km) AS mx FROM d)
SELECT n AS pairs_with_distance, (sign(CAST((a) AS DOUBLE)) * floor(abs(CAST((a) AS DOUBLE)) * CAST(100 AS DOUBLE) + 0.5) / CAST(100 AS DOUBLE)) AS avg_distance_km, (sign(CAST((med) AS DOUBLE)) * floor(abs(CAST((med) AS DOUBLE)) * CAST(100 AS DOUBLE) + 0.5) / CAST(100 AS DOUBLE)) AS median_distance_km,
       (sign(CAST((p90) AS DOUBLE)) * floor(abs(CAST((p90) AS DOUBLE)) * CAST(100 AS DOUBLE) + 0.5) / CAST(100 AS DOUBLE)) AS p90_distance_km, (sign(CAST((mx) AS DOUBLE)) * floor(abs(CAST((mx) AS DOUBLE)) * CAST(100 AS DOUBLE) + 0.5) / CAST(100 AS DOUBLE)) AS max_distance_km
FROM s
