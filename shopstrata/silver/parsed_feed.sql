-- Every feed line with its strictly typed fields; doc is null unless it is one JSON object.
-- DuckDB also accepts NaN, Infinity and trailing commas, so those are looked for outside strings.
WITH checked AS (
    SELECT *, CASE
        WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{') AND NOT regexp_matches(
            regexp_replace(raw_line, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[}\]]')
        THEN raw_line END AS doc
    FROM review_feed
)
SELECT *,
    CASE WHEN json_type(doc, 'user_id') = 'VARCHAR' THEN doc ->> 'user_id' END AS user_id,
    CASE WHEN json_type(doc, 'product_id') = 'VARCHAR' THEN doc ->> 'product_id' END AS product_id,
    CASE WHEN json_type(doc, 'rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast(doc ->> 'rating' AS DOUBLE) END AS rating,
    CASE WHEN json_type(doc, 'verified_purchase') = 'BOOLEAN'
        THEN (doc ->> 'verified_purchase') = 'true' END AS verified_purchase
FROM checked
