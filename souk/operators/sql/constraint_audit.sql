-- Violations of every constraint of the curated model.
SELECT 'market_orders.pk' AS constraint_name, (SELECT count(*) FROM market_orders x WHERE NOT (order_id IS NOT NULL)) + (SELECT count(*) FROM market_orders x WHERE order_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT order_id FROM market_orders x WHERE order_id IS NOT NULL)) AS violations
UNION ALL
SELECT 'customers.pk' AS constraint_name, (SELECT count(*) FROM customers x WHERE NOT (customer_id IS NOT NULL)) + (SELECT count(*) FROM customers x WHERE customer_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM customers x WHERE customer_id IS NOT NULL)) AS violations
UNION ALL
SELECT 'order_items.pk' AS constraint_name, (SELECT count(*) FROM order_items x WHERE NOT (order_id IS NOT NULL AND order_item_id IS NOT NULL)) + (SELECT count(*) FROM order_items x WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM order_items x WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL)) AS violations
UNION ALL
SELECT 'products.pk' AS constraint_name, (SELECT count(*) FROM products x WHERE NOT (product_id IS NOT NULL)) + (SELECT count(*) FROM products x WHERE product_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT product_id FROM products x WHERE product_id IS NOT NULL)) AS violations
UNION ALL
SELECT 'sellers.pk' AS constraint_name, (SELECT count(*) FROM sellers x WHERE NOT (seller_id IS NOT NULL)) + (SELECT count(*) FROM sellers x WHERE seller_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT seller_id FROM sellers x WHERE seller_id IS NOT NULL)) AS violations
UNION ALL
SELECT 'payments.pk' AS constraint_name, (SELECT count(*) FROM payments x WHERE NOT (order_id IS NOT NULL AND payment_sequential IS NOT NULL)) + (SELECT count(*) FROM payments x WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT order_id, payment_sequential FROM payments x WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL)) AS violations
UNION ALL
SELECT 'reviews.pk' AS constraint_name, (SELECT count(*) FROM reviews x WHERE NOT (review_id IS NOT NULL AND order_id IS NOT NULL)) + (SELECT count(*) FROM reviews x WHERE review_id IS NOT NULL AND order_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT review_id, order_id FROM reviews x WHERE review_id IS NOT NULL AND order_id IS NOT NULL)) AS violations
UNION ALL
SELECT 'categories.pk' AS constraint_name, (SELECT count(*) FROM categories x WHERE NOT (product_category_name IS NOT NULL)) + (SELECT count(*) FROM categories x WHERE product_category_name IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT product_category_name FROM categories x WHERE product_category_name IS NOT NULL)) AS violations
UNION ALL
SELECT 'geolocation.pk' AS constraint_name, (SELECT count(*) FROM (SELECT DISTINCT geolocation_zip_code_prefix FROM geolocation) x WHERE NOT (geolocation_zip_code_prefix IS NOT NULL)) + (SELECT count(*) FROM (SELECT DISTINCT geolocation_zip_code_prefix FROM geolocation) x WHERE geolocation_zip_code_prefix IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT geolocation_zip_code_prefix FROM (SELECT DISTINCT geolocation_zip_code_prefix FROM geolocation) x WHERE geolocation_zip_code_prefix IS NOT NULL)) AS violations
UNION ALL
SELECT 'market_orders.fk.customer_id' AS constraint_name, count(*) AS violations FROM market_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers x WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'order_items.fk.order_id' AS constraint_name, count(*) AS violations FROM order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM market_orders x WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'payments.fk.order_id' AS constraint_name, count(*) AS violations FROM payments WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM market_orders x WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'reviews.fk.order_id' AS constraint_name, count(*) AS violations FROM reviews WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM market_orders x WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'order_items.fk.product_id' AS constraint_name, count(*) AS violations FROM order_items WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products x WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'order_items.fk.seller_id' AS constraint_name, count(*) AS violations FROM order_items WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM sellers x WHERE seller_id IS NOT NULL)
UNION ALL
SELECT 'products.fk.product_category_name' AS constraint_name, count(*) AS violations FROM products WHERE product_category_name IS NOT NULL AND product_category_name NOT IN (SELECT product_category_name FROM (SELECT product_category_name FROM categories UNION SELECT product_category_name FROM products WHERE product_category_name IS NOT NULL) x WHERE product_category_name IS NOT NULL)
UNION ALL
SELECT 'market_orders.not_null' AS constraint_name, count(*) FILTER (WHERE order_id IS NULL OR customer_id IS NULL OR order_status IS NULL OR order_purchase_timestamp IS NULL OR order_estimated_delivery_date IS NULL) AS violations FROM market_orders
UNION ALL
SELECT 'customers.not_null' AS constraint_name, count(*) FILTER (WHERE customer_id IS NULL OR customer_unique_id IS NULL OR customer_zip_code_prefix IS NULL OR customer_city IS NULL OR customer_state IS NULL) AS violations FROM customers
UNION ALL
SELECT 'order_items.not_null' AS constraint_name, count(*) FILTER (WHERE order_id IS NULL OR order_item_id IS NULL OR product_id IS NULL OR seller_id IS NULL OR shipping_limit_date IS NULL OR price IS NULL OR freight_value IS NULL) AS violations FROM order_items
UNION ALL
SELECT 'products.not_null' AS constraint_name, count(*) FILTER (WHERE product_id IS NULL) AS violations FROM products
UNION ALL
SELECT 'sellers.not_null' AS constraint_name, count(*) FILTER (WHERE seller_id IS NULL OR seller_zip_code_prefix IS NULL OR seller_city IS NULL OR seller_state IS NULL) AS violations FROM sellers
UNION ALL
SELECT 'payments.not_null' AS constraint_name, count(*) FILTER (WHERE order_id IS NULL OR payment_sequential IS NULL OR payment_type IS NULL OR payment_installments IS NULL OR payment_value IS NULL) AS violations FROM payments
UNION ALL
SELECT 'reviews.not_null' AS constraint_name, count(*) FILTER (WHERE review_id IS NULL OR order_id IS NULL OR review_score IS NULL OR review_creation_date IS NULL OR review_answer_timestamp IS NULL) AS violations FROM reviews
UNION ALL
SELECT 'categories.not_null' AS constraint_name, count(*) FILTER (WHERE product_category_name IS NULL) AS violations FROM categories
UNION ALL
SELECT 'geolocation.not_null' AS constraint_name, count(*) FILTER (WHERE lat IS NULL OR lng IS NULL OR geolocation_city IS NULL
  OR geolocation_state IS NULL OR geolocation_zip_code_prefix IS NULL) AS violations FROM (
  WITH gd AS (SELECT DISTINCT * FROM geolocation),
gmed AS (SELECT geolocation_zip_code_prefix AS z, quantile_cont(geolocation_lat, 0.5) AS lat, quantile_cont(geolocation_lng, 0.5) AS lng
         FROM gd GROUP BY 1),
gpairs AS (SELECT geolocation_zip_code_prefix AS z, geolocation_city, geolocation_state, count(*) AS n FROM gd GROUP BY 1, 2, 3),
gmode AS (SELECT *, row_number() OVER (PARTITION BY z ORDER BY n DESC, geolocation_city ASC NULLS LAST, geolocation_state ASC NULLS LAST) AS rn FROM gpairs),
g AS (SELECT gmode.z, gmed.lat, gmed.lng, gmode.geolocation_state AS st FROM gmode LEFT JOIN gmed USING (z) WHERE rn = 1)
  SELECT m.z AS geolocation_zip_code_prefix, med.lat, med.lng, m.geolocation_city, m.geolocation_state
  FROM gmode m LEFT JOIN gmed med ON med.z = m.z WHERE rn = 1)
