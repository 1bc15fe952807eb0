WITH timed AS (
    SELECT DISTINCT reading_id, device_id, metric, ts, value, received_at
    FROM readings
    WHERE ts IS NOT NULL
)
SELECT device_id, ts::DATE AS reading_date,
    count(*) AS n_readings,
    min(value) FILTER (isfinite(value)) AS min_value,
    max(value) FILTER (isfinite(value)) AS max_value,
    sum(value) FILTER (isfinite(value)) AS total_value
FROM timed
GROUP BY ALL
