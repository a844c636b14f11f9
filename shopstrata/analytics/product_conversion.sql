WITH visits AS (
    SELECT product_id, list(event_type) AS types FROM ${sessionized_events}
    WHERE product_id IS NOT NULL
    GROUP BY user_id, session_seq, product_id
)
SELECT product_id, count(*) FILTER (list_contains(types, 'page_view')) AS viewed_sessions,
    count(*) FILTER (list_contains(types, 'add_to_cart')) AS carted_sessions,
    count(*) FILTER (list_contains(types, 'purchase')) AS bought_sessions,
    count(*) FILTER (types @> ['page_view', 'add_to_cart']) / nullif(viewed_sessions, 0) AS cart_rate,
    count(*) FILTER (types @> ['add_to_cart', 'purchase']) / nullif(carted_sessions, 0) AS buy_rate
FROM visits
GROUP BY product_id
