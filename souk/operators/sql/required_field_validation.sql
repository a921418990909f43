-- Rows missing a required field in customers, orders and items.
SELECT 'customers' AS table_name, count(*) FILTER (WHERE customer_id IS NULL OR customer_unique_id IS NULL
       OR customer_zip_code_prefix IS NULL OR customer_city IS NULL OR customer_state IS NULL) AS rows_with_missing_required FROM customers
UNION ALL
SELECT 'market_orders', count(*) FILTER (WHERE order_id IS NULL OR customer_id IS NULL OR order_status IS NULL
       OR order_purchase_timestamp IS NULL OR order_estimated_delivery_date IS NULL) FROM market_orders
UNION ALL
SELECT 'order_items', count(*) FILTER (WHERE order_id IS NULL OR order_item_id IS NULL OR product_id IS NULL OR seller_id IS NULL
       OR shipping_limit_date IS NULL OR price IS NULL OR freight_value IS NULL) FROM order_items
