-- Distinct (buyer, purchase month) of delivered orders with the buyer's first month.
WITH 
bm AS (
  SELECT DISTINCT c.customer_unique_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month
  FROM market_orders o JOIN customers c USING (customer_id)
  WHERE o.order_status = 'delivered' AND c.customer_unique_id IS NOT NULL
), bmf AS (
  SELECT *, min(month) OVER (PARTITION BY customer_unique_id) AS first_month FROM bm
)
SELECT customer_unique_id, month, first_month FROM bmf
