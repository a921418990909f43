WITH sold AS (
    SELECT i.*, coalesce(c.customer_state, '') AS state, coalesce(c.customer_city, '') AS city
    FROM order_items i
    JOIN market_orders o ON o.order_id = i.order_id AND o.order_status = 'delivered'
    LEFT JOIN customers c USING (customer_id)
), entities AS (
    SELECT 'product' AS kind, '' AS state, product_id AS entity, order_id, price FROM sold
    UNION ALL SELECT 'seller', '', seller_id, order_id, price FROM sold
    UNION ALL SELECT 'city', state, city, order_id, price FROM sold
), sums AS (
    SELECT kind, state, entity, count(DISTINCT order_id) AS orders, count(*) AS items_sold, CAST(sum(price) AS DECIMAL(20,2)) AS product_gmv
    FROM entities GROUP BY ALL
)
SELECT *, row_number() OVER best AS position,
    CAST(100 * product_gmv AS DOUBLE) / nullif(CAST(sum(product_gmv) OVER (PARTITION BY kind) AS DOUBLE), 0) AS gmv_share,
    CAST(100 * sum(product_gmv) OVER best AS DOUBLE) / nullif(CAST(sum(product_gmv) OVER (PARTITION BY kind) AS DOUBLE), 0) AS cumulative_gmv_share
FROM sums
WINDOW best AS (PARTITION BY kind ORDER BY product_gmv DESC, state, entity)
