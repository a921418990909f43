-- Items reduced to one row per order.
SELECT order_id, count(*) AS items_count, count(DISTINCT product_id) AS unique_products_count,
       count(DISTINCT seller_id) AS sellers_count, CAST(sum(price) AS DECIMAL(20,2)) AS product_value,
       CAST(sum(freight_value) AS DECIMAL(20,2)) AS freight_value
FROM order_items GROUP BY order_id
