-- Freight per order by customer state for delivered orders with items.
WITH o AS (
  SELECT i.order_id, c.customer_state, sum(price) AS gmv, sum(freight_value) AS freight
  FROM order_items i JOIN market_orders m USING (order_id) JOIN customers c USING (customer_id)
  WHERE m.order_status = 'delivered' GROUP BY 1, 2
), s AS (
  SELECT customer_state AS state, count(*) AS n, sum(gmv) AS gmv, sum(freight) AS freight,
         quantile_cont(CAST(freight * 100 AS DOUBLE), 0.5) AS med FROM o GROUP BY 1
)
SELECT state, n AS orders, CAST(gmv AS DECIMAL(20,2)) AS product_gmv, CAST(freight AS DECIMAL(20,2)) AS total_freight_value,
       (CASE WHEN (CAST((100 * CAST((n) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((CAST((freight) * 100 AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((n) AS HUGEINT)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((CAST((freight) * 100 AS HUGEINT)) AS HUGEINT)) * sign(CAST((100 * CAST((n) AS HUGEINT)) AS HUGEINT)) * CAST((2 * abs(CAST((CAST((freight) * 100 AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((100 * CAST((n) AS HUGEINT)) AS HUGEINT))) // (2 * abs(CAST((100 * CAST((n) AS HUGEINT)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS avg_freight_value_per_order, (sign(CAST((med) AS DOUBLE)) * floor(abs(CAST((med) AS DOUBLE)) + 0.5) / 100.0::DOUBLE) AS median_freight_value_per_order,
       (CASE WHEN (CAST((CAST((gmv) * 100 AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((freight) * 100 AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((CAST((gmv) * 100 AS HUGEINT)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((freight) * 100 AS HUGEINT)) AS HUGEINT)) * sign(CAST((CAST((gmv) * 100 AS HUGEINT)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((freight) * 100 AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((CAST((gmv) * 100 AS HUGEINT)) AS HUGEINT))) // (2 * abs(CAST((CAST((gmv) * 100 AS HUGEINT)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS freight_to_product_gmv_pct
FROM s ORDER BY avg_freight_value_per_order DESC NULLS LAST, state
