WITH timely AS (
    SELECT DISTINCT reading_id, device_id, metric, ts, value
    FROM readings
    WHERE ts BETWEEN received_at - INTERVAL 24 HOURS AND received_at + INTERVAL 5 MINUTES
)
SELECT *, lag(value) OVER (PARTITION BY device_id, metric ORDER BY ts, reading_id) AS previous_value
FROM timely
WHERE isfinite(value)
QUALIFY value > 200 AND coalesce(previous_value <= 200, true)
