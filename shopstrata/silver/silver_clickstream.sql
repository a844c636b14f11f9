SELECT event_id, user_id, session_id AS source_session_id, event_type, product_id, event_at, device,
    referrer, session_seq, event_index, secs_since_prev,
    concat_ws(',',
        CASE WHEN coalesce(event_type, '') NOT IN ('page_view', 'add_to_cart', 'checkout', 'purchase')
            THEN 'unknown_type' END,
        CASE WHEN product_id IS NULL THEN 'missing_product' END,
        CASE WHEN received_at > event_at + INTERVAL 1 HOUR THEN 'late' END) AS dq_flags
FROM ${sessionized_events}
