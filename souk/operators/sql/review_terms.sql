WITH texts AS (
    SELECT review_score, list_distinct(regexp_extract_all(nfc_normalize(lower(review_comment_message)), '\p{L}[\p{L}\p{M}]*')) AS words FROM reviews
), worded AS (
    SELECT * FROM texts WHERE len(words) > 0
), terms AS (
    SELECT word, count(*) AS reviews, count(*) FILTER (review_score <= 2) AS negative_reviews, count(*) FILTER (review_score >= 4) AS positive_reviews
    FROM (SELECT review_score, unnest(words) AS word FROM worded) GROUP BY word
)
SELECT *, negative_reviews / reviews / nullif((SELECT count(*) FILTER (review_score <= 2) / count(*) FROM worded), 0) AS negative_lift
FROM terms
