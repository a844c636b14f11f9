WITH reviews AS (
    SELECT DISTINCT * REPLACE (nullif(trim(review_message, ' '), '') AS review_message)
    FROM market_reviews
)
SELECT review_id, order_id, score, reviewed_at, review_message,
    coalesce(length(review_message), 0)::INT AS message_length,
    nullif(count(review_message) OVER (PARTITION BY review_message), 0) AS same_text_count,
    row_number() OVER (
        PARTITION BY order_id ORDER BY reviewed_at DESC NULLS LAST, review_id DESC) = 1 AS is_latest,
    concat_ws(',',
        CASE WHEN coalesce(score, 0) NOT BETWEEN 1 AND 5 THEN 'bad_score' END,
        CASE WHEN order_id NOT IN (SELECT order_id FROM market_orders) THEN 'unknown_order' END,
        CASE WHEN reviewed_at IS NULL THEN 'missing_time' END) AS dq_flags
FROM reviews
