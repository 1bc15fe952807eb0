WITH timely AS (
    SELECT DISTINCT reading_id, device_id, metric, ts, value
    FROM readings
    WHERE ts BETWEEN received_at - INTERVAL 24 HOURS AND received_at + INTERVAL 5 MINUTES
)
SELECT metric,
    date_trunc('hour', ts) AS window_start,
    date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
    count(*) AS n_readings,
    min(value) FILTER (isfinite(value)) AS min_value,
    max(value) FILTER (isfinite(value)) AS max_value,
    sum(value) FILTER (isfinite(value)) AS total_value
FROM timely
GROUP BY ALL
