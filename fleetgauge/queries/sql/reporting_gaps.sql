WITH timed AS (
    SELECT DISTINCT reading_id, device_id, metric, ts, value, received_at
    FROM readings
    WHERE ts IS NOT NULL
)
SELECT device_id,
    lag(ts) OVER by_time AS gap_start, ts AS gap_end,
    lag(reading_id) OVER by_time AS before_id, reading_id AS after_id,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM timed
WINDOW by_time AS (PARTITION BY device_id ORDER BY ts, reading_id)
QUALIFY gap_end > gap_start + INTERVAL 24 HOURS
