WITH reviews AS (
    SELECT *,
        CASE WHEN json_type(doc, 'timestamp') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> 'timestamp' AS BIGINT) END AS millis
    FROM ${parsed_feed}
    WHERE doc IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY raw_line)
)
SELECT line_no, user_id, product_id, rating,
    CASE WHEN json_type(doc, 'text') = 'VARCHAR'
        THEN nullif(trim(doc ->> 'text', ' '), '') END AS review_text,
    CASE WHEN millis BETWEEN 0 AND 253402300799999 THEN epoch_ms(millis) END AS reviewed_at,
    CASE WHEN json_type(doc, 'helpful_vote') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(doc ->> 'helpful_vote' AS BIGINT) END AS helpful_vote,
    verified_purchase,
    CASE WHEN json_type(doc, 'images') = 'ARRAY'
        THEN json_array_length(doc, 'images')::INT END AS image_count,
    concat_ws(',',
        CASE WHEN coalesce(rating, 0) NOT BETWEEN 1 AND 5 THEN 'bad_rating' END,
        CASE WHEN user_id IS NULL THEN 'missing_user' END,
        CASE WHEN product_id IS NULL THEN 'missing_product' END,
        CASE WHEN reviewed_at IS NULL THEN 'missing_time' END) AS dq_flags
FROM reviews
