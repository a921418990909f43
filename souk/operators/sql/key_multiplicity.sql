-- How often keys repeat.
SELECT 'customers.customer_unique_id' AS key_name, count(*) AS distinct_keys, count(*) FILTER (WHERE n > 1) AS repeated_keys, max(n) AS max_rows_per_key FROM (SELECT customer_unique_id, count(*) AS n FROM customers WHERE customer_unique_id IS NOT NULL GROUP BY 1)
UNION ALL
SELECT 'order_items.order_id' AS key_name, count(*) AS distinct_keys, count(*) FILTER (WHERE n > 1) AS repeated_keys, max(n) AS max_rows_per_key FROM (SELECT order_id, count(*) AS n FROM order_items WHERE order_id IS NOT NULL GROUP BY 1)
UNION ALL
SELECT 'payments.order_id' AS key_name, count(*) AS distinct_keys, count(*) FILTER (WHERE n > 1) AS repeated_keys, max(n) AS max_rows_per_key FROM (SELECT order_id, count(*) AS n FROM payments WHERE order_id IS NOT NULL GROUP BY 1)
UNION ALL
SELECT 'reviews.order_id' AS key_name, count(*) AS distinct_keys, count(*) FILTER (WHERE n > 1) AS repeated_keys, max(n) AS max_rows_per_key FROM (SELECT order_id, count(*) AS n FROM reviews WHERE order_id IS NOT NULL GROUP BY 1)
UNION ALL
SELECT 'reviews.review_id' AS key_name, count(*) AS distinct_keys, count(*) FILTER (WHERE n > 1) AS repeated_keys, max(n) AS max_rows_per_key FROM (SELECT review_id, count(*) AS n FROM reviews WHERE review_id IS NOT NULL GROUP BY 1)
UNION ALL
SELECT 'geolocation.geolocation_zip_code_prefix' AS key_name, count(*) AS distinct_keys, count(*) FILTER (WHERE n > 1) AS repeated_keys, max(n) AS max_rows_per_key FROM (SELECT geolocation_zip_code_prefix, count(*) AS n FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1)
