WITH kept AS (
    SELECT * FROM ${parsed_feed}
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND rating BETWEEN 1 AND 5
    QUALIFY row_number() OVER (
        PARTITION BY user_id, product_id
        ORDER BY CASE WHEN json_type(doc, 'timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(doc ->> 'timestamp' AS DOUBLE) END DESC NULLS LAST, line_no DESC) = 1
)
SELECT product_id, count(*) AS review_count, count(*) FILTER (rating <= 2) AS low_count,
    count(*) FILTER (verified_purchase) AS verified_count, avg(rating) AS mean_rating,
    (sum(rating) + 10 * (SELECT avg(rating) FROM kept)) / (count(*) + 10) AS weighted_rating
FROM kept
GROUP BY product_id
