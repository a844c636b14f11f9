-- Every distinct web event; event_at is null where its time is unreadable.
SELECT * REPLACE (
        lower(nullif(trim(event_type, ' '), '')) AS event_type,
        lower(nullif(trim(device, ' '), '')) AS device),
    CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        AND event_time >= '0001' THEN try_cast(event_time AS TIMESTAMP) END AS event_at
FROM (SELECT DISTINCT * FROM clickstream)
