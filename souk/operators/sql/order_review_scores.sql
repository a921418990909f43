-- Reviews reduced to one row per order.
SELECT order_id, count(*) AS review_records_count, avg(review_score) AS avg_review_score,
       coalesce(bool_or(trim(review_comment_message, ' ') <> ''), false) AS has_comment
FROM reviews GROUP BY order_id
