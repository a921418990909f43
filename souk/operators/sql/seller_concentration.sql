-- Share of delivered GMV held by the largest sellers.
WITH sg AS (SELECT seller_id, sum(price) AS gmv FROM (SELECT oi.* FROM order_items oi WHERE oi.order_id IN (SELECT order_id FROM market_orders WHERE order_status = 'delivered')) d GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY gmv DESC NULLS LAST, seller_id) AS rn FROM sg),
s AS (
  SELECT count(*) AS n, sum(gmv) AS total, quantile_cont(CAST(gmv * 100 AS DOUBLE), 0.5) AS med,
         sum(gmv) FILTER (WHERE rn <= 10) AS t10, sum(gmv) FILTER (WHERE rn <= 50) AS t50, sum(gmv) FILTER (WHERE rn <= 100) AS t100
  FROM r
)
SELECT n AS active_sellers, CAST(total AS DECIMAL(20,2)) AS total_product_gmv, (sign(CAST((med) AS DOUBLE)) * floor(abs(CAST((med) AS DOUBLE)) + 0.5) / 100.0::DOUBLE) AS median_seller_gmv,
       (CASE WHEN (CAST((100 * CAST((n) AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((CAST((total) * 100 AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((n) AS HUGEINT)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((CAST((total) * 100 AS HUGEINT)) AS HUGEINT)) * sign(CAST((100 * CAST((n) AS HUGEINT)) AS HUGEINT)) * CAST((2 * abs(CAST((CAST((total) * 100 AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((100 * CAST((n) AS HUGEINT)) AS HUGEINT))) // (2 * abs(CAST((100 * CAST((n) AS HUGEINT)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS avg_seller_gmv, (CASE WHEN (CAST((CAST((total) * 100 AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((t10) * 100 AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((CAST((total) * 100 AS HUGEINT)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((t10) * 100 AS HUGEINT)) AS HUGEINT)) * sign(CAST((CAST((total) * 100 AS HUGEINT)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((t10) * 100 AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((CAST((total) * 100 AS HUGEINT)) AS HUGEINT))) // (2 * abs(CAST((CAST((total) * 100 AS HUGEINT)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS top_10_sellers_gmv_share,
       (CASE WHEN (CAST((CAST((total) * 100 AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((t50) * 100 AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((CAST((total) * 100 AS HUGEINT)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((t50) * 100 AS HUGEINT)) AS HUGEINT)) * sign(CAST((CAST((total) * 100 AS HUGEINT)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((t50) * 100 AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((CAST((total) * 100 AS HUGEINT)) AS HUGEINT))) // (2 * abs(CAST((CAST((total) * 100 AS HUGEINT)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS top_50_sellers_gmv_share, (CASE WHEN (CAST((CAST((total) * 100 AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((100 * CAST((t100) * 100 AS HUGEINT)) AS HUGEINT)) IS NULL OR (CAST((CAST((total) * 100 AS HUGEINT)) AS HUGEINT)) = 0 THEN NULL ELSE sign(CAST((100 * CAST((t100) * 100 AS HUGEINT)) AS HUGEINT)) * sign(CAST((CAST((total) * 100 AS HUGEINT)) AS HUGEINT)) * CAST((2 * abs(CAST((100 * CAST((t100) * 100 AS HUGEINT)) AS HUGEINT)) * 100 + abs(CAST((CAST((total) * 100 AS HUGEINT)) AS HUGEINT))) // (2 * abs(CAST((CAST((total) * 100 AS HUGEINT)) AS HUGEINT))) AS DOUBLE) / CAST(100 AS DOUBLE) END) AS top_100_sellers_gmv_share
FROM s
