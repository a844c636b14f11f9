WITH visits AS MATERIALIZED ${sessionized_events},
abandoned AS (
    SELECT user_id, session_start, product_id,
        max(event_at) FILTER (event_type = 'add_to_cart') AS last_added_at
    FROM visits
    WHERE product_id IS NOT NULL
    GROUP BY user_id, session_start, product_id
    HAVING max(event_index) FILTER (event_type = 'add_to_cart')
        > coalesce(max(event_index) FILTER (event_type = 'purchase'), 0)
)
SELECT a.*, list_price, (
    SELECT min(event_at) FROM visits v
    WHERE v.user_id = a.user_id AND v.product_id = a.product_id AND event_type = 'purchase'
        AND event_at > last_added_at AND event_at <= last_added_at + INTERVAL 168 HOUR
) AS recovered_at
FROM abandoned a LEFT JOIN ${current_products} p ON p.product_id = a.product_id
