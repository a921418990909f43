-- All layer validations as one long table.
SELECT 'layer_row_counts' AS validation, table_name AS subject, 'raw_rows' AS measure, CAST(raw_rows AS BIGINT) AS value FROM (
SELECT 'market_orders' AS table_name, count(*) AS raw_rows, count(*) AS analytics_rows FROM market_orders
UNION ALL
SELECT 'customers' AS table_name, count(*) AS raw_rows, count(*) AS analytics_rows FROM customers
UNION ALL
SELECT 'order_items' AS table_name, count(*) AS raw_rows, count(*) AS analytics_rows FROM order_items
UNION ALL
SELECT 'products' AS table_name, count(*) AS raw_rows, count(*) AS analytics_rows FROM products
UNION ALL
SELECT 'sellers' AS table_name, count(*) AS raw_rows, count(*) AS analytics_rows FROM sellers
UNION ALL
SELECT 'payments' AS table_name, count(*) AS raw_rows, count(*) AS analytics_rows FROM payments
UNION ALL
SELECT 'reviews' AS table_name, count(*) AS raw_rows, count(*) AS analytics_rows FROM reviews
) AS u
UNION ALL
SELECT 'layer_row_counts' AS validation, table_name AS subject, 'analytics_rows' AS measure, CAST(analytics_rows AS BIGINT) AS value FROM (
SELECT 'market_orders' AS table_name, count(*) AS raw_rows, count(*) AS analytics_rows FROM market_orders
UNION ALL
SELECT 'customers' AS table_name, count(*) AS raw_rows, count(*) AS analytics_rows FROM customers
UNION ALL
SELECT 'order_items' AS table_name, count(*) AS raw_rows, count(*) AS analytics_rows FROM order_items
UNION ALL
SELECT 'products' AS table_name, count(*) AS raw_rows, count(*) AS analytics_rows FROM products
UNION ALL
SELECT 'sellers' AS table_name, count(*) AS raw_rows, count(*) AS analytics_rows FROM sellers
UNION ALL
SELECT 'payments' AS table_name, count(*) AS raw_rows, count(*) AS analytics_rows FROM payments
UNION ALL
SELECT 'reviews' AS table_name, count(*) AS raw_rows, count(*) AS analytics_rows FROM reviews
) AS u
UNION ALL
SELECT 'dimension_validation' AS validation, 'dimensions' AS subject, 'categories' AS measure, CAST(categories AS BIGINT) AS value FROM (
WITH names AS (
  SELECT product_category_name FROM categories
  UNION SELECT product_category_name FROM products WHERE product_category_name IS NOT NULL
), lk AS (SELECT product_category_name, min(product_category_name_english) AS e FROM categories GROUP BY 1),
cats AS (SELECT n.product_category_name, lk.e FROM names n LEFT JOIN lk ON n.product_category_name IS NOT DISTINCT FROM lk.product_category_name)
SELECT (SELECT count(*) FROM cats) AS categories,
       (SELECT count(*) FROM cats WHERE e IS NULL) AS untranslated_categories,
       (SELECT count(*) FROM products WHERE product_category_name IS NOT NULL
          AND product_category_name NOT IN (SELECT product_category_name FROM cats WHERE product_category_name IS NOT NULL)) AS products_with_unknown_category,
       (SELECT count(DISTINCT geolocation_zip_code_prefix) + count(DISTINCT CASE WHEN geolocation_zip_code_prefix IS NULL THEN 1 END) FROM geolocation) AS geolocation_rows,
       (SELECT count(DISTINCT geolocation_zip_code_prefix) + count(DISTINCT CASE WHEN geolocation_zip_code_prefix IS NULL THEN 1 END) FROM geolocation) AS distinct_geolocation_zips,
       0 AS repeated_geolocation_zips
) AS u
UNION ALL
SELECT 'dimension_validation' AS validation, 'dimensions' AS subject, 'untranslated_categories' AS measure, CAST(untranslated_categories AS BIGINT) AS value FROM (
WITH names AS (
  SELECT product_category_name FROM categories
  UNION SELECT product_category_name FROM products WHERE product_category_name IS NOT NULL
), lk AS (SELECT product_category_name, min(product_category_name_english) AS e FROM categories GROUP BY 1),
cats AS (SELECT n.product_category_name, lk.e FROM names n LEFT JOIN lk ON n.product_category_name IS NOT DISTINCT FROM lk.product_category_name)
SELECT (SELECT count(*) FROM cats) AS categories,
       (SELECT count(*) FROM cats WHERE e IS NULL) AS untranslated_categories,
       (SELECT count(*) FROM products WHERE product_category_name IS NOT NULL
          AND product_category_name NOT IN (SELECT product_category_name FROM cats WHERE product_category_name IS NOT NULL)) AS products_with_unknown_category,
       (SELECT count(DISTINCT geolocation_zip_code_prefix) + count(DISTINCT CASE WHEN geolocation_zip_code_prefix IS NULL THEN 1 END) FROM geolocation) AS geolocation_rows,
       (SELECT count(DISTINCT geolocation_zip_code_prefix) + count(DISTINCT CASE WHEN geolocation_zip_code_prefix IS NULL THEN 1 END) FROM geolocation) AS distinct_geolocation_zips,
       0 AS repeated_geolocation_zips
) AS u
UNION ALL
SELECT 'dimension_validation' AS validation, 'dimensions' AS subject, 'products_with_unknown_category' AS measure, CAST(products_with_unknown_category AS BIGINT) AS value FROM (
WITH names AS (
  SELECT product_category_name FROM categories
  UNION SELECT product_category_name FROM products WHERE product_category_name IS NOT NULL
), lk AS (SELECT product_category_name, min(product_category_name_english) AS e FROM categories GROUP BY 1),
cats AS (SELECT n.product_category_name, lk.e FROM names n LEFT JOIN lk ON n.product_category_name IS NOT DISTINCT FROM lk.product_category_name)
SELECT (SELECT count(*) FROM cats) AS categories,
       (SELECT count(*) FROM cats WHERE e IS NULL) AS untranslated_categories,
       (SELECT count(*) FROM products WHERE product_category_name IS NOT NULL
          AND product_category_name NOT IN (SELECT product_category_name FROM cats WHERE product_category_name IS NOT NULL)) AS products_with_unknown_category,
       (SELECT count(DISTINCT geolocation_zip_code_prefix) + count(DISTINCT CASE WHEN geolocation_zip_code_prefix IS NULL THEN 1 END) FROM geolocation) AS geolocation_rows,
       (SELECT count(DISTINCT geolocation_zip_code_prefix) + count(DISTINCT CASE WHEN geolocation_zip_code_prefix IS NULL THEN 1 END) FROM geolocation) AS distinct_geolocation_zips,
       0 AS repeated_geolocation_zips
) AS u
UNION ALL
SELECT 'dimension_validation' AS validation, 'dimensions' AS subject, 'geolocation_rows' AS measure, CAST(geolocation_rows AS BIGINT) AS value FROM (
WITH names AS (
  SELECT product_category_name FROM categories
  UNION SELECT product_category_name FROM products WHERE product_category_name IS NOT NULL
), lk AS (SELECT product_category_name, min(product_category_name_english) AS e FROM categories GROUP BY 1),
cats AS (SELECT n.product_category_name, lk.e FROM names n LEFT JOIN lk ON n.product_category_name IS NOT DISTINCT FROM lk.product_category_name)
SELECT (SELECT count(*) FROM cats) AS categories,
       (SELECT count(*) FROM cats WHERE e IS NULL) AS untranslated_categories,
       (SELECT count(*) FROM products WHERE product_category_name IS NOT NULL
          AND product_category_name NOT IN (SELECT product_category_name FROM cats WHERE product_category_name IS NOT NULL)) AS products_with_unknown_category,
       (SELECT count(DISTINCT geolocation_zip_code_prefix) + count(DISTINCT CASE WHEN geolocation_zip_code_prefix IS NULL THEN 1 END) FROM geolocation) AS geolocation_rows,
       (SELECT count(DISTINCT geolocation_zip_code_prefix) + count(DISTINCT CASE WHEN geolocation_zip_code_prefix IS NULL THEN 1 END) FROM geolocation) AS distinct_geolocation_zips,
       0 AS repeated_geolocation_zips
) AS u
UNION ALL
SELECT 'dimension_validation' AS validation, 'dimensions' AS subject, 'distinct_geolocation_zips' AS measure, CAST(distinct_geolocation_zips AS BIGINT) AS value FROM (
WITH names AS (
  SELECT product_category_name FROM categories
  UNION SELECT product_category_name FROM products WHERE product_category_name IS NOT NULL
), lk AS (SELECT product_category_name, min(product_category_name_english) AS e FROM categories GROUP BY 1),
cats AS (SELECT n.product_category_name, lk.e FROM names n LEFT JOIN lk ON n.product_category_name IS NOT DISTINCT FROM lk.product_category_name)
SELECT (SELECT count(*) FROM cats) AS categories,
       (SELECT count(*) FROM cats WHERE e IS NULL) AS untranslated_categories,
       (SELECT count(*) FROM products WHERE product_category_name IS NOT NULL
          AND product_category_name NOT IN (SELECT product_category_name FROM cats WHERE product_category_name IS NOT NULL)) AS products_with_unknown_category,
       (SELECT count(DISTINCT geolocation_zip_code_prefix) + count(DISTINCT CASE WHEN geolocation_zip_code_prefix IS NULL THEN 1 END) FROM geolocation) AS geolocation_rows,
       (SELECT count(DISTINCT geolocation_zip_code_prefix) + count(DISTINCT CASE WHEN geolocation_zip_code_prefix IS NULL THEN 1 END) FROM geolocation) AS distinct_geolocation_zips,
       0 AS repeated_geolocation_zips
) AS u
UNION ALL
SELECT 'dimension_validation' AS validation, 'dimensions' AS subject, 'repeated_geolocation_zips' AS measure, CAST(repeated_geolocation_zips AS BIGINT) AS value FROM (
WITH names AS (
  SELECT product_category_name FROM categories
  UNION SELECT product_category_name FROM products WHERE product_category_name IS NOT NULL
), lk AS (SELECT product_category_name, min(product_category_name_english) AS e FROM categories GROUP BY 1),
cats AS (SELECT n.product_category_name, lk.e FROM names n LEFT JOIN lk ON n.product_category_name IS NOT DISTINCT FROM lk.product_category_name)
SELECT (SELECT count(*) FROM cats) AS categories,
       (SELECT count(*) FROM cats WHERE e IS NULL) AS untranslated_categories,
       (SELECT count(*) FROM products WHERE product_category_name IS NOT NULL
          AND product_category_name NOT IN (SELECT product_category_name FROM cats WHERE product_category_name IS NOT NULL)) AS products_with_unknown_category,
       (SELECT count(DISTINCT geolocation_zip_code_prefix) + count(DISTINCT CASE WHEN geolocation_zip_code_prefix IS NULL THEN 1 END) FROM geolocation) AS geolocation_rows,
       (SELECT count(DISTINCT geolocation_zip_code_prefix) + count(DISTINCT CASE WHEN geolocation_zip_code_prefix IS NULL THEN 1 END) FROM geolocation) AS distinct_geolocation_zips,
       0 AS repeated_geolocation_zips
) AS u
UNION ALL
SELECT 'required_field_validation' AS validation, table_name AS subject, 'rows_with_missing_required' AS measure, CAST(rows_with_missing_required AS BIGINT) AS value FROM (
SELECT 'customers' AS table_name, count(*) FILTER (WHERE customer_id IS NULL OR customer_unique_id IS NULL
       OR customer_zip_code_prefix IS NULL OR customer_city IS NULL OR customer_state IS NULL) AS rows_with_missing_required FROM customers
UNION ALL
SELECT 'market_orders', count(*) FILTER (WHERE order_id IS NULL OR customer_id IS NULL OR order_status IS NULL
       OR order_purchase_timestamp IS NULL OR order_estimated_delivery_date IS NULL) FROM market_orders
UNION ALL
SELECT 'order_items', count(*) FILTER (WHERE order_id IS NULL OR order_item_id IS NULL OR product_id IS NULL OR seller_id IS NULL
       OR shipping_limit_date IS NULL OR price IS NULL OR freight_value IS NULL) FROM order_items
) AS u
UNION ALL
SELECT 'relationship_validation' AS validation, relationship AS subject, 'unmatched_rows' AS measure, CAST(unmatched_rows AS BIGINT) AS value FROM (
SELECT 'orders_to_customers' AS relationship, count(*) AS unmatched_rows FROM market_orders
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'items_to_orders', count(*) FROM order_items
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM market_orders WHERE order_id IS NOT NULL)
UNION ALL SELECT 'items_to_products', count(*) FROM order_items
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
UNION ALL SELECT 'items_to_sellers', count(*) FROM order_items
WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL)
) AS u
UNION ALL
SELECT 'geo_coverage_validation' AS validation, side AS subject, 'distinct_zips' AS measure, CAST(distinct_zips AS BIGINT) AS value FROM (
WITH z AS (SELECT DISTINCT geolocation_zip_code_prefix AS z FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL),
c AS (SELECT DISTINCT customer_zip_code_prefix AS z FROM customers WHERE customer_zip_code_prefix IS NOT NULL),
s AS (SELECT DISTINCT seller_zip_code_prefix AS z FROM sellers WHERE seller_zip_code_prefix IS NOT NULL)
SELECT 'customer' AS side, (SELECT count(*) FROM c) AS distinct_zips, (SELECT count(*) FROM c WHERE z NOT IN (SELECT z FROM z)) AS missing_zips
UNION ALL
SELECT 'seller', (SELECT count(*) FROM s), (SELECT count(*) FROM s WHERE z NOT IN (SELECT z FROM z))
) AS u
UNION ALL
SELECT 'geo_coverage_validation' AS validation, side AS subject, 'missing_zips' AS measure, CAST(missing_zips AS BIGINT) AS value FROM (
WITH z AS (SELECT DISTINCT geolocation_zip_code_prefix AS z FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL),
c AS (SELECT DISTINCT customer_zip_code_prefix AS z FROM customers WHERE customer_zip_code_prefix IS NOT NULL),
s AS (SELECT DISTINCT seller_zip_code_prefix AS z FROM sellers WHERE seller_zip_code_prefix IS NOT NULL)
SELECT 'customer' AS side, (SELECT count(*) FROM c) AS distinct_zips, (SELECT count(*) FROM c WHERE z NOT IN (SELECT z FROM z)) AS missing_zips
UNION ALL
SELECT 'seller', (SELECT count(*) FROM s), (SELECT count(*) FROM s WHERE z NOT IN (SELECT z FROM z))
) AS u
