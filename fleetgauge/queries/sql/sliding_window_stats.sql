WITH timed AS (
    SELECT DISTINCT reading_id, device_id, metric, ts, value, received_at
    FROM readings
    WHERE ts IS NOT NULL
), placed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, ts) - to_minutes(unnest([0, 15, 30, 45]))
        AS window_start
    FROM timed
)
SELECT metric, window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS n_readings,
    min(value) FILTER (isfinite(value)) AS min_value,
    max(value) FILTER (isfinite(value)) AS max_value,
    sum(value) FILTER (isfinite(value)) AS total_value
FROM placed
GROUP BY ALL
