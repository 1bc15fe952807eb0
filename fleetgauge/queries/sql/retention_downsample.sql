WITH usable AS (
    SELECT DISTINCT reading_id, device_id, metric, ts, value
    FROM readings
    WHERE ts IS NOT NULL AND isfinite(value)
), cutoff AS (
    SELECT max(received_at)::DATE - INTERVAL 7 DAYS FROM readings
)
SELECT reading_id, 'raw' AS tier, device_id, metric, ts, 1::BIGINT AS n_readings,
    value AS min_value, value AS max_value, value AS total_value
FROM usable
WHERE ts >= (FROM cutoff)
UNION ALL
SELECT min(reading_id), 'hourly', device_id, metric, date_trunc('hour', ts), count(*),
    min(value), max(value), sum(value)
FROM usable
WHERE ts < (FROM cutoff)
GROUP BY ALL
