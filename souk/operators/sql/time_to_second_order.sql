WITH orders AS (
    SELECT customer_unique_id AS buyer, order_purchase_timestamp::DATE AS day,
        row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp) AS n
    FROM market_orders JOIN customers USING (customer_id)
    WHERE order_status = 'delivered'
), waits AS (
    SELECT buyer, max(day) FILTER (n = 2) IS NOT NULL AS returned,
        date_diff('day', min(day), coalesce(max(day) FILTER (n = 2), (SELECT max(day) FROM orders))) AS days
    FROM orders GROUP BY buyer
), steps AS (
    SELECT days, (SELECT count(*) FROM waits w WHERE w.days >= waits.days) AS buyers_at_risk, count(*) AS returning_buyers
    FROM waits WHERE returned GROUP BY days
)
SELECT CAST(days AS INT) AS days, buyers_at_risk, returning_buyers,
    1 - (SELECT product(1 - s.returning_buyers / s.buyers_at_risk) FROM steps s WHERE s.days <= steps.days) AS returned_share
FROM steps
