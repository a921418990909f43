-- Pairs of categories that the same buyers buy.
WITH c AS (SELECT product_category_name AS name, min(product_category_name_english) AS english FROM categories GROUP BY 1),
b AS (
  SELECT DISTINCT u.customer_unique_id AS buyer, coalesce(c.english, p.product_category_name, 'unknown') AS category
  FROM order_items i JOIN market_orders o USING (order_id) JOIN customers u USING (customer_id)
  LEFT JOIN products p USING (product_id) LEFT JOIN c ON c.name = p.product_category_name
  WHERE o.order_status = 'delivered' AND u.customer_unique_id IS NOT NULL
), n AS (SELECT category, count(*) AS buyers FROM b GROUP BY 1),
pairs AS (
  SELECT x.category AS category_a, y.category AS category_b, count(*) AS buyers_both
  FROM b x JOIN b y ON x.buyer = y.buyer AND x.category < y.category GROUP BY 1, 2
)
SELECT category_a, category_b, buyers_both, a.buyers AS buyers_a, z.buyers AS buyers_b,
       CAST(buyers_both AS DOUBLE) * (SELECT count(DISTINCT buyer) FROM b) / (CAST(a.buyers AS DOUBLE) * z.buyers) AS lift
FROM pairs JOIN n a ON a.category = category_a JOIN n z ON z.category = category_b
