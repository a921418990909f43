-- ZIP prefixes with several cities or several states.
SELECT 'city' AS dependent, count(*) AS zips, count(*) FILTER (WHERE n > 1) AS violating_zips
FROM (SELECT geolocation_zip_code_prefix, count(DISTINCT geolocation_city) AS n FROM geolocation
      WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_city IS NOT NULL GROUP BY 1)
UNION ALL
SELECT 'state', count(*), count(*) FILTER (WHERE n > 1)
FROM (SELECT geolocation_zip_code_prefix, count(DISTINCT geolocation_state) AS n FROM geolocation
      WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_state IS NOT NULL GROUP BY 1)
