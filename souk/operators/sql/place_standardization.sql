WITH zips AS (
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
), parties AS (
    SELECT 'customer' AS party, customer_id AS party_id, customer_zip_code_prefix AS zip, customer_city AS city, customer_state AS state FROM customers
    UNION ALL
    SELECT 'seller', seller_id, seller_zip_code_prefix, seller_city, seller_state FROM sellers
), clean AS (
    SELECT party, party_id, state, geolocation_state AS zip_state,
        trim(regexp_replace(strip_accents(lower(split_part(city, '/', 1))), '\s+', ' ', 'g')) AS declared,
        trim(regexp_replace(strip_accents(lower(split_part(geolocation_city, '/', 1))), '\s+', ' ', 'g')) AS zip_city
    FROM parties LEFT JOIN zips ON zip = geolocation_zip_code_prefix AND geolocation_city IS NOT NULL AND geolocation_state IS NOT NULL
)
SELECT party, party_id, coalesce(zip_city, declared) AS standard_city, CASE WHEN zip_city IS NULL THEN state ELSE zip_state END AS standard_state,
    CASE WHEN zip_city IS NULL THEN 'declared' ELSE 'zip' END AS place_source,
    zip_city IS NULL OR (declared = zip_city AND state = zip_state) AS agrees
FROM clean
