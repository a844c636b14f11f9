WITH hosted AS (
    SELECT *, lower(nullif(regexp_extract(referrer, '://([^/?#:]*)', 1), '')) AS host
    FROM ${usable_events}
), touches AS (
    SELECT coalesce(t.host, '(direct)') AS host,
        row_number() OVER (PARTITION BY p.event_id ORDER BY t.event_at, t.event_id) AS touch_no,
        count(*) OVER (PARTITION BY p.event_id) AS touch_count
    FROM (SELECT * FROM hosted WHERE event_type = 'purchase') p
    LEFT JOIN (SELECT * FROM hosted WHERE host IS NOT NULL) t
        ON t.user_id = p.user_id AND t.event_at BETWEEN p.event_at - INTERVAL 168 HOUR AND p.event_at
)
SELECT host, count(*) FILTER (touch_no = 1) AS first_touch,
    count(*) FILTER (touch_no = touch_count) AS last_touch, sum(1 / touch_count) AS linear_credit
FROM touches
GROUP BY host
