SELECT event_id AS reading_id, user_id AS device_id, event_type AS metric, ts, value, props
FROM events
