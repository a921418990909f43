-- Anomalies among delivered orders against the known number (and worth) of each.
WITH d AS (SELECT * FROM market_orders WHERE order_status = 'delivered'),
cards AS (
  SELECT order_id, payment_value, coalesce(payment_installments, 0) <= 0 AS unset
  FROM payments WHERE payment_type = 'credit_card' AND order_id IN (SELECT order_id FROM d)
), found(check_name, anomalies, worth, known, known_worth) AS (
  SELECT 'delivered_orders_without_payment', count(*), NULL, 1, NULL FROM d WHERE order_id NOT IN (SELECT order_id FROM payments)
  UNION ALL SELECT 'credit_card_nonpositive_installments', count(*), coalesce(sum(payment_value), 0), 2, 188.63 FROM cards WHERE unset
  UNION ALL SELECT 'credit_card_orders_excluded_from_installment_analysis', count(*), NULL, 2, NULL
    FROM (SELECT order_id FROM cards GROUP BY 1 HAVING bool_and(unset))
  UNION ALL SELECT 'missing_approval_timestamp', count(*), NULL, 14, NULL FROM d WHERE order_approved_at IS NULL
  UNION ALL SELECT 'missing_carrier_delivery_timestamp', count(*), NULL, 2, NULL FROM d WHERE order_delivered_carrier_date IS NULL
  UNION ALL SELECT 'missing_customer_delivery_timestamp', count(*), NULL, 8, NULL FROM d WHERE order_delivered_customer_date IS NULL
  UNION ALL SELECT 'carrier_before_approval', count(*), NULL, 1350, NULL FROM d WHERE order_delivered_carrier_date < order_approved_at
  UNION ALL SELECT 'customer_delivery_before_carrier', count(*), NULL, 23, NULL FROM d WHERE order_delivered_customer_date < order_delivered_carrier_date
)
SELECT check_name, anomalies, CAST(worth AS DECIMAL(20,2)) AS affected_payment_value,
       CASE WHEN anomalies = 0 THEN 'PASS'
            WHEN anomalies = known AND (known_worth IS NULL OR worth = known_worth) THEN 'KNOWN_DATA_ISSUE' ELSE 'FAIL' END AS status
FROM found
