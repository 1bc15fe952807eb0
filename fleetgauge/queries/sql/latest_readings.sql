SELECT device_id, metric, reading_id, ts, value
FROM readings
WHERE ts IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY device_id, metric ORDER BY ts DESC, reading_id DESC)
