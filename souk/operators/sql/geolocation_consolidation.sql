-- One point, city and state per ZIP prefix (repeats dropped first).
WITH d AS (SELECT DISTINCT * FROM geolocation),
med AS (SELECT geolocation_zip_code_prefix, quantile_cont(geolocation_lat, 0.5) AS lat, quantile_cont(geolocation_lng, 0.5) AS lng
        FROM d GROUP BY 1),
pairs AS (SELECT geolocation_zip_code_prefix, geolocation_city, geolocation_state, count(*) AS n FROM d GROUP BY 1, 2, 3),
mode AS (
  SELECT *, row_number() OVER (PARTITION BY geolocation_zip_code_prefix
         ORDER BY n DESC, geolocation_city ASC NULLS LAST, geolocation_state ASC NULLS LAST) AS rn
  FROM pairs
)
SELECT m.geolocation_zip_code_prefix, med.lat AS geolocation_lat, med.lng AS geolocation_lng,
       m.geolocation_city, m.geolocation_state
FROM mode m LEFT JOIN med USING (geolocation_zip_code_prefix) WHERE m.rn = 1
