-- Delivered sales by the customer's declared state.
WITH items AS (SELECT order_id, count(*) AS items_count, sum(price) AS gmv FROM order_items GROUP BY order_id),
s AS (
  SELECT c.customer_state AS state, count(DISTINCT c.customer_unique_id) AS customers, count(*) AS orders,
         sum(i.items_count) AS items_sold, sum(i.gmv) AS product_gmv
  FROM market_orders o JOIN customers c USING (customer_id) LEFT JOIN items i USING (order_id)
  WHERE o.order_status = 'delivered' GROUP BY 1
), t AS (SELECT sum(product_gmv) AS total FROM s)
SELECT state, customers, orders, items_sold, CAST(product_gmv AS DECIMAL(20,2)) AS product_gmv,
       (CASE WHEN (CAST((CAST((total) * 100 AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((product_gmv) * 100 AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((CAST((total) * 100 AS HUGEINT)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((product_gmv) * 100 AS HUGEINT)) AS HUGEINT)) * sign(CAST((CAST((total) * 100 AS HUGEINT)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((product_gmv) * 100 AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((CAST((total) * 100 AS HUGEINT)) AS HUGEINT))) // (2 * abs(CAST((CAST((total) * 100 AS HUGEINT)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS gmv_share, (CASE WHEN (CAST((100 * CAST((orders) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((CAST((product_gmv) * 100 AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((orders) AS HUGEINT)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((CAST((product_gmv) * 100 AS HUGEINT)) AS HUGEINT)) * sign(CAST((100 * CAST((orders) AS HUGEINT)) AS HUGEINT)) * CAST((2 * abs(CAST((CAST((product_gmv) * 100 AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((100 * CAST((orders) AS HUGEINT)) AS HUGEINT))) // (2 * abs(CAST((100 * CAST((orders) AS HUGEINT)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS aov,
       (CASE WHEN (CAST((customers) AS HUGEINT)) IS NULL OR (CAST((orders) AS HUGEINT)) IS NULL OR (CAST((customers) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((orders) AS HUGEINT)) * sign(CAST((customers) AS HUGEINT)) * CAST((2 * abs(CAST((orders) AS HUGEINT)) * 100 + abs(CAST((customers) AS HUGEINT))) // (2 * abs(CAST((customers) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS orders_per_customer, (CASE WHEN (CAST((orders) AS HUGEINT)) IS NULL OR (CAST((items_sold) AS HUGEINT)) IS NULL OR (CAST((orders) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((items_sold) AS HUGEINT)) * sign(CAST((orders) AS HUGEINT)) * CAST((2 * abs(CAST((items_sold) AS HUGEINT)) * 100 + abs(CAST((orders) AS HUGEINT))) // (2 * abs(CAST((orders) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS avg_items_per_order
FROM s, t ORDER BY product_gmv DESC NULLS LAST, state
