WITH days AS (
    SELECT CAST(unnest(generate_series(min(order_purchase_timestamp)::DATE, max(order_purchase_timestamp)::DATE, INTERVAL 1 DAY)) AS DATE) AS day
    FROM market_orders
), orders AS (
    SELECT order_purchase_timestamp::DATE AS bought, order_approved_at::DATE AS approved, order_delivered_carrier_date::DATE AS shipped,
        order_delivered_customer_date::DATE AS delivered, order_estimated_delivery_date::DATE AS due
    FROM market_orders
    WHERE order_status NOT IN ('canceled', 'unavailable')
      AND NOT (order_status = 'delivered' AND order_delivered_customer_date IS NULL)
), stages AS (
    SELECT day, bought = day AS new, delivered IS NOT DISTINCT FROM day AS done, bought <= day AND (delivered IS NULL OR delivered > day) AS open,
        CASE WHEN shipped <= day THEN 3 WHEN approved <= day THEN 2 ELSE 1 END AS stage, due < day AS late
    FROM days LEFT JOIN orders ON bought <= day OR delivered = day
)
SELECT day, count(*) FILTER (new) AS purchased_orders, count(*) FILTER (done) AS delivered_orders, count(*) FILTER (open) AS open_orders,
    count(*) FILTER (open AND stage = 1) AS awaiting_approval, count(*) FILTER (open AND stage = 2) AS awaiting_carrier,
    count(*) FILTER (open AND stage = 3) AS in_transit, count(*) FILTER (open AND late) AS overdue_orders
FROM stages
GROUP BY day
