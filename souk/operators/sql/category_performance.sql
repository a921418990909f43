-- Sales, reach and review scores per category of delivered items.
WITH 
di AS (
  SELECT d.*, coalesce(c.product_category_name_english, p.product_category_name, 'unknown') AS category
  FROM (SELECT oi.* FROM order_items oi WHERE oi.order_id IN (SELECT order_id FROM market_orders WHERE order_status = 'delivered')) d
  LEFT JOIN products p USING (product_id)
  LEFT JOIN (SELECT product_category_name, min(product_category_name_english) AS product_category_name_english
             FROM categories GROUP BY 1) c ON c.product_category_name = p.product_category_name
), rs AS (SELECT order_id, avg(review_score) AS score FROM reviews GROUP BY order_id),
g AS (
  SELECT category, count(DISTINCT order_id) AS orders, count(*) AS items_sold, count(DISTINCT product_id) AS sku_count,
         count(DISTINCT seller_id) AS active_sellers, sum(price) AS gmv FROM di GROUP BY 1
), rv AS (
  SELECT p.category, count(rs.score) AS rev, avg(rs.score) AS a
  FROM (SELECT DISTINCT category, order_id FROM di) p LEFT JOIN rs USING (order_id) GROUP BY 1
), t AS (SELECT sum(price) AS total FROM di)
SELECT g.category, orders, items_sold, sku_count, active_sellers, CAST(gmv AS DECIMAL(20,2)) AS product_gmv,
       (CASE WHEN (CAST((CAST((total) * 100 AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((gmv) * 100 AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((CAST((total) * 100 AS HUGEINT)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((gmv) * 100 AS HUGEINT)) AS HUGEINT)) * sign(CAST((CAST((total) * 100 AS HUGEINT)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((gmv) * 100 AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((CAST((total) * 100 AS HUGEINT)) AS HUGEINT))) // (2 * abs(CAST((CAST((total) * 100 AS HUGEINT)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS gmv_share, (CASE WHEN (CAST((100 * CAST((items_sold) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((CAST((gmv) * 100 AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((items_sold) AS HUGEINT)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((CAST((gmv) * 100 AS HUGEINT)) AS HUGEINT)) * sign(CAST((100 * CAST((items_sold) AS HUGEINT)) AS HUGEINT)) * CAST((2 * abs(CAST((CAST((gmv) * 100 AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((100 * CAST((items_sold) AS HUGEINT)) AS HUGEINT))) // (2 * abs(CAST((100 * CAST((items_sold) AS HUGEINT)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS aiv,
       (CASE WHEN (CAST((orders) AS HUGEINT)) IS NULL OR (CAST((items_sold) AS HUGEINT)) IS NULL OR (CAST((orders) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((items_sold) AS HUGEINT)) * sign(CAST((orders) AS HUGEINT)) * CAST((2 * abs(CAST((items_sold) AS HUGEINT)) * 100 + abs(CAST((orders) AS HUGEINT))) // (2 * abs(CAST((orders) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS avg_category_items_per_order, coalesce(rev, 0) AS orders_with_review,
       (CASE WHEN (CAST((orders) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((coalesce(rev, 0)) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((orders) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((coalesce(rev, 0)) AS HUGEINT)) AS HUGEINT)) * sign(CAST((orders) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((coalesce(rev, 0)) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((orders) AS HUGEINT))) // (2 * abs(CAST((orders) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS order_review_coverage, (sign(CAST((a) AS DOUBLE)) * floor(round(abs(CAST((a) AS DOUBLE)) * 100, 9) + 0.5) / CAST(100 AS DOUBLE)) AS avg_order_review_score,
       CAST(dense_rank() OVER (ORDER BY gmv DESC NULLS LAST) AS INTEGER) AS gmv_rank
FROM g LEFT JOIN rv USING (category), t ORDER BY gmv DESC NULLS LAST, g.category
