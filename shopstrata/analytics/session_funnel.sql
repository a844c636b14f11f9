WITH sessions AS (
    SELECT coalesce(min(device) FILTER (event_index = 1), 'unknown') AS entry_device,
        min(event_index) FILTER (event_type = 'page_view') AS viewed,
        min(event_index) FILTER (event_type = 'add_to_cart') AS added,
        min(event_index) FILTER (event_type = 'checkout') AS checked,
        min(event_index) FILTER (event_type = 'purchase') AS bought
    FROM ${sessionized_events}
    GROUP BY user_id, session_seq
), devices AS (
    SELECT entry_device, [
        count(viewed),
        count(*) FILTER (viewed < added),
        count(*) FILTER (viewed < added AND added < checked),
        count(*) FILTER (viewed < added AND added < checked AND checked < bought)] AS reached
    FROM sessions
    GROUP BY entry_device
)
SELECT entry_device, step_no,
    ['page_view', 'add_to_cart', 'checkout', 'purchase'][step_no] AS step_name,
    reached[step_no] AS sessions_reached, reached[step_no - 1] - reached[step_no] AS dropped,
    reached[step_no] / nullif(reached[step_no - 1], 0) AS step_rate
FROM (SELECT *, unnest([1, 2, 3, 4]) AS step_no FROM devices)
