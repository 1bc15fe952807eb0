SELECT DISTINCT reading_id, device_id, metric, ts, value, props, received_at
FROM readings
