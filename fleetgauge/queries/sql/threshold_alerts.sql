WITH usable AS (
    SELECT DISTINCT reading_id, device_id, metric, ts, value
    FROM readings
    WHERE ts IS NOT NULL AND isfinite(value)
)
SELECT *, lag(value) OVER (PARTITION BY device_id, metric ORDER BY ts, reading_id) AS previous_value
FROM usable
QUALIFY value > 200 AND coalesce(previous_value <= 200, true)
