WITH methods AS (
    SELECT DISTINCT shipping_method, regexp_matches(shipping_method, '(?s)^[0-9]{1,3}-.') AS ranked
    FROM ${current_orders}
    WHERE shipping_method IS NOT NULL
)
SELECT left(sha256(shipping_method), 32) AS shipping_key, shipping_method,
    CASE WHEN ranked THEN split_part(shipping_method, '-', 1)::INT END AS speed_rank,
    CASE WHEN ranked THEN substr(shipping_method, strpos(shipping_method, '-') + 1)
        ELSE shipping_method END AS method_label
FROM methods
UNION ALL BY NAME SELECT '-1' AS shipping_key
