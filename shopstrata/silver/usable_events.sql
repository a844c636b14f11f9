-- The distinct web events with a user and a readable time.
SELECT * FROM ${typed_events} WHERE user_id IS NOT NULL AND event_at IS NOT NULL
