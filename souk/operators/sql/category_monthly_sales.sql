-- Per purchase month and category of delivered items.
WITH 
di AS (
  SELECT d.*, coalesce(c.product_category_name_english, p.product_category_name, 'unknown') AS category
  FROM (SELECT oi.* FROM order_items oi WHERE oi.order_id IN (SELECT order_id FROM market_orders WHERE order_status = 'delivered')) d
  LEFT JOIN products p USING (product_id)
  LEFT JOIN (SELECT product_category_name, min(product_category_name_english) AS product_category_name_english
             FROM categories GROUP BY 1) c ON c.product_category_name = p.product_category_name
), rs AS (SELECT order_id, avg(review_score) AS score FROM reviews GROUP BY order_id),
g AS (
  SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month, di.category,
         count(DISTINCT di.order_id) AS orders, count(*) AS items_sold, sum(di.price) AS gmv
  FROM di JOIN market_orders o USING (order_id) GROUP BY 1, 2
), t AS (SELECT month, sum(gmv) AS mg FROM g GROUP BY 1)
SELECT g.month, category, orders, items_sold, CAST(gmv AS DECIMAL(20,2)) AS product_gmv,
       (CASE WHEN (CAST((CAST((mg) * 100 AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((gmv) * 100 AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((CAST((mg) * 100 AS HUGEINT)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((gmv) * 100 AS HUGEINT)) AS HUGEINT)) * sign(CAST((CAST((mg) * 100 AS HUGEINT)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((gmv) * 100 AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((CAST((mg) * 100 AS HUGEINT)) AS HUGEINT))) // (2 * abs(CAST((CAST((mg) * 100 AS HUGEINT)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS month_gmv_share
FROM g JOIN t USING (month)
