WITH timed AS (
    SELECT DISTINCT reading_id, device_id, metric, ts, value, received_at
    FROM readings
    WHERE ts IS NOT NULL
), marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY device_id ORDER BY ts) + INTERVAL 30 MINUTES AS starts
    FROM timed
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY device_id ORDER BY ts) AS session_no
    FROM marked
)
SELECT device_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_readings
FROM numbered
GROUP BY device_id, session_no
