-- Usable events with their session, from one plain window per user.
WITH gaps AS (
    SELECT *, date_diff('second', lag(event_at) OVER history, event_at) AS secs_since_prev
    FROM ${usable_events}
    WINDOW history AS (PARTITION BY user_id ORDER BY event_at, event_id)
), numbered AS (
    SELECT *, count(*) FILTER (coalesce(secs_since_prev > 1800, true)) OVER history AS session_seq
    FROM gaps
    WINDOW history AS (PARTITION BY user_id ORDER BY event_at, event_id)
)
SELECT *, row_number() OVER visit AS event_index, min(event_at) OVER visit AS session_start
FROM numbered
WINDOW visit AS (PARTITION BY user_id, session_seq ORDER BY event_at, event_id)
