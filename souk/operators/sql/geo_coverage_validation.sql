-- Customer and seller ZIP prefixes missing from consolidated coordinates.
WITH z AS (SELECT DISTINCT geolocation_zip_code_prefix AS z FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL),
c AS (SELECT DISTINCT customer_zip_code_prefix AS z FROM customers WHERE customer_zip_code_prefix IS NOT NULL),
s AS (SELECT DISTINCT seller_zip_code_prefix AS z FROM sellers WHERE seller_zip_code_prefix IS NOT NULL)
SELECT 'customer' AS side, (SELECT count(*) FROM c) AS distinct_zips, (SELECT count(*) FROM c WHERE z NOT IN (SELECT z FROM z)) AS missing_zips
UNION ALL
SELECT 'seller', (SELECT count(*) FROM s), (SELECT count(*) FROM s WHERE z NOT IN (SELECT z FROM z))
