-- Delivered item sales by the seller's declared state.
WITH di AS (SELECT d.*, s.seller_state FROM (SELECT oi.* FROM order_items oi WHERE oi.order_id IN (SELECT order_id FROM market_orders WHERE order_status = 'delivered')) d JOIN sellers s USING (seller_id)),
g AS (
  SELECT seller_state AS state, count(DISTINCT seller_id) AS sellers, count(DISTINCT order_id) AS orders,
         count(*) AS items_sold, count(DISTINCT product_id) AS sku_count, sum(price) AS product_gmv
  FROM di GROUP BY 1
), t AS (SELECT sum(price) AS total FROM di)
SELECT state, sellers, orders, items_sold, sku_count, CAST(product_gmv AS DECIMAL(20,2)) AS product_gmv,
       (CASE WHEN (CAST((CAST((total) * 100 AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((product_gmv) * 100 AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((CAST((total) * 100 AS HUGEINT)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((product_gmv) * 100 AS HUGEINT)) AS HUGEINT)) * sign(CAST((CAST((total) * 100 AS HUGEINT)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((product_gmv) * 100 AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((CAST((total) * 100 AS HUGEINT)) AS HUGEINT))) // (2 * abs(CAST((CAST((total) * 100 AS HUGEINT)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS gmv_share, (CASE WHEN (CAST((100 * CAST((items_sold) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((CAST((product_gmv) * 100 AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((items_sold) AS HUGEINT)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((CAST((product_gmv) * 100 AS HUGEINT)) AS HUGEINT)) * sign(CAST((100 * CAST((items_sold) AS HUGEINT)) AS HUGEINT)) * CAST((2 * abs(CAST((CAST((product_gmv) * 100 AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((100 * CAST((items_sold) AS HUGEINT)) AS HUGEINT))) // (2 * abs(CAST((100 * CAST((items_sold) AS HUGEINT)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS aiv,
       (CASE WHEN (CAST((100 * CAST((sellers) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((CAST((product_gmv) * 100 AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((sellers) AS HUGEINT)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((CAST((product_gmv) * 100 AS HUGEINT)) AS HUGEINT)) * sign(CAST((100 * CAST((sellers) AS HUGEINT)) AS HUGEINT)) * CAST((2 * abs(CAST((CAST((product_gmv) * 100 AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((100 * CAST((sellers) AS HUGEINT)) AS HUGEINT))) // (2 * abs(CAST((100 * CAST((sellers) AS HUGEINT)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS avg_gmv_per_seller
FROM g, t ORDER BY product_gmv DESC NULLS LAST, state
