WITH codes AS (
    SELECT promotion_code,
        min(purchased_at)::DATE AS first_used, max(purchased_at)::DATE AS last_used,
        sum(discount) FILTER (price > 0) AS discounts, sum(price) FILTER (price > 0) AS prices
    FROM ${current_lines} LEFT JOIN ${current_orders} USING (order_id)
    WHERE promotion_code IS NOT NULL
    GROUP BY ALL
)
SELECT left(sha256(promotion_code), 32) AS promotion_key, promotion_code, first_used, last_used,
    discounts::DOUBLE / prices AS discount_rate,
    CASE WHEN coalesce(discounts, 0) <= 0 THEN 'none' WHEN discounts * 10 <= prices THEN 'low'
        ELSE 'high' END AS discount_band
FROM codes
UNION ALL BY NAME SELECT '-1' AS promotion_key
