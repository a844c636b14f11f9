WITH visits AS (
    SELECT DISTINCT user_id, event_at::DATE AS visited,
        (min(event_at) OVER (PARTITION BY user_id))::DATE AS first_visited
    FROM ${usable_events}
), calendar AS (
    SELECT unnest(generate_series(min(visited), max(visited), INTERVAL 1 DAY))::DATE AS activity_date
    FROM visits
)
SELECT activity_date,
    count(DISTINCT user_id) FILTER (visited = activity_date) AS active_1d,
    count(DISTINCT user_id) FILTER (visited > activity_date - 7) AS active_7d,
    count(DISTINCT user_id) AS active_28d,
    count(DISTINCT user_id) FILTER (first_visited = activity_date) AS new_users
FROM calendar LEFT JOIN visits ON visited BETWEEN activity_date - 27 AND activity_date
GROUP BY activity_date
