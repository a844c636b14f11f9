SELECT user_id, session_start, max(event_at) AS session_end,
    date_diff('second', session_start, max(event_at)) AS duration_secs, count(*) AS event_count,
    count(*) FILTER (event_type = 'page_view') AS page_views,
    count(*) FILTER (event_type = 'add_to_cart') AS cart_adds,
    count(*) FILTER (event_type = 'checkout') AS checkouts,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    count(DISTINCT product_id) AS product_count,
    coalesce(min(device) FILTER (event_index = 1), 'unknown') AS entry_device,
    purchases > 0 AS converted
FROM ${sessionized_events}
GROUP BY user_id, session_start
