-- One-row marketplace summary: volumes over all orders, sales over delivered ones.
WITH items AS (
  SELECT order_id, count(*) AS items_count, sum(price) AS gmv FROM order_items GROUP BY order_id
), pays AS (
  SELECT order_id, sum(payment_value) AS paid FROM payments GROUP BY order_id
), all_orders AS (
  SELECT count(*) AS total_orders,
         count(*) FILTER (WHERE o.order_status = 'delivered') AS delivered_orders,
         count(*) FILTER (WHERE o.order_status = 'canceled') AS canceled_orders,
         count(DISTINCT c.customer_unique_id) AS total_customers,
         min(CAST(o.order_purchase_timestamp AS DATE)) AS first_order_date,
         max(CAST(o.order_purchase_timestamp AS DATE)) AS last_order_date
  FROM market_orders o LEFT JOIN customers c USING (customer_id)
), per_buyer AS (
  SELECT c.customer_unique_id, count(*) AS n
  FROM market_orders o JOIN customers c USING (customer_id)
  WHERE o.order_status = 'delivered' AND c.customer_unique_id IS NOT NULL
  GROUP BY c.customer_unique_id
), buyers AS (
  SELECT count(*) AS delivered_customers, count(*) FILTER (WHERE n > 1) AS repeat_customers FROM per_buyer
), sales AS (
  SELECT sum(i.items_count) AS items_sold,
         sum(i.gmv) AS product_gmv, sum(p.paid) AS total_payment_value
  FROM market_orders o LEFT JOIN items i USING (order_id) LEFT JOIN pays p USING (order_id)
  WHERE o.order_status = 'delivered'
), assortment AS (
  SELECT count(DISTINCT oi.product_id) AS sold_sku_count, count(DISTINCT oi.seller_id) AS active_sellers,
         count(DISTINCT p.product_category_name) AS known_active_categories
  FROM order_items oi LEFT JOIN products p USING (product_id)
  WHERE oi.order_id IN (SELECT order_id FROM market_orders WHERE order_status = 'delivered')
)
SELECT total_orders, delivered_orders, (CASE WHEN (CAST((total_orders) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((delivered_orders) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((total_orders) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((delivered_orders) AS HUGEINT)) AS HUGEINT)) * sign(CAST((total_orders) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((delivered_orders) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((total_orders) AS HUGEINT))) // (2 * abs(CAST((total_orders) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS delivered_rate,
       canceled_orders, (CASE WHEN (CAST((total_orders) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((canceled_orders) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((total_orders) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((canceled_orders) AS HUGEINT)) AS HUGEINT)) * sign(CAST((total_orders) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((canceled_orders) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((total_orders) AS HUGEINT))) // (2 * abs(CAST((total_orders) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS cancellation_rate,
       total_customers, first_order_date, last_order_date,
       delivered_customers, repeat_customers, (CASE WHEN (CAST((delivered_customers) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((repeat_customers) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((delivered_customers) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((repeat_customers) AS HUGEINT)) AS HUGEINT)) * sign(CAST((delivered_customers) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((repeat_customers) AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((delivered_customers) AS HUGEINT))) // (2 * abs(CAST((delivered_customers) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS repeat_customer_rate,
       (CASE WHEN (CAST((delivered_customers) AS HUGEINT)) IS NULL OR (CAST((delivered_orders) AS HUGEINT)) IS NULL OR (CAST((delivered_customers) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((delivered_orders) AS HUGEINT)) * sign(CAST((delivered_customers) AS HUGEINT)) * CAST((2 * abs(CAST((delivered_orders) AS HUGEINT)) * 100 + abs(CAST((delivered_customers) AS HUGEINT))) // (2 * abs(CAST((delivered_customers) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS purchase_frequency,
       items_sold, (CASE WHEN (CAST((delivered_orders) AS HUGEINT)) IS NULL OR (CAST((items_sold) AS HUGEINT)) IS NULL OR (CAST((delivered_orders) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((items_sold) AS HUGEINT)) * sign(CAST((delivered_orders) AS HUGEINT)) * CAST((2 * abs(CAST((items_sold) AS HUGEINT)) * 100 + abs(CAST((delivered_orders) AS HUGEINT))) // (2 * abs(CAST((delivered_orders) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS avg_items_per_order,
       sold_sku_count, active_sellers, known_active_categories,
       CAST(product_gmv AS DECIMAL(20,2)) AS product_gmv, CAST(total_payment_value AS DECIMAL(20,2)) AS total_payment_value,
       (CASE WHEN (CAST((100 * CAST((delivered_orders) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((CAST((product_gmv) * 100 AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((delivered_orders) AS HUGEINT)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((CAST((product_gmv) * 100 AS HUGEINT)) AS HUGEINT)) * sign(CAST((100 * CAST((delivered_orders) AS HUGEINT)) AS HUGEINT)) * CAST((2 * abs(CAST((CAST((product_gmv) * 100 AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((100 * CAST((delivered_orders) AS HUGEINT)) AS HUGEINT))) // (2 * abs(CAST((100 * CAST((delivered_orders) AS HUGEINT)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS aov
FROM all_orders, buyers, sales, assortment
