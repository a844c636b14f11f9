WITH distinct_events AS (
    SELECT *, received_at::DATE AS received_date, epoch_us(received_at) - epoch_us(event_at) AS micros
    FROM ${typed_events}
), shared AS (
    SELECT received_date FROM distinct_events WHERE session_id IS NOT NULL
    GROUP BY received_date, session_id
    HAVING count(DISTINCT user_id) > 1
)
SELECT received_date,
    (SELECT count(*) FROM clickstream WHERE received_at::DATE = e.received_date) AS raw_rows,
    count(*) AS event_count,
    count(*) - count(user_id) AS anonymous_events,
    count(*) - count(event_at) AS unreadable_events,
    count(*) FILTER (micros < 0) AS early_events,
    count(*) FILTER (micros BETWEEN 0 AND 3600000000) AS timely_events,
    count(*) FILTER (micros > 3600000000) AS late_events,
    floor(max(micros) / 1000000)::BIGINT AS max_delay_secs,
    (SELECT count(*) FROM shared WHERE shared.received_date = e.received_date) AS shared_session_ids
FROM distinct_events e
GROUP BY received_date
