WITH usable AS (
    SELECT DISTINCT reading_id, device_id, metric, ts, value
    FROM readings
    WHERE ts IS NOT NULL AND isfinite(value)
), alerts AS (
    SELECT *
    FROM usable
    QUALIFY value > 200
        AND lag(value, 1, 0) OVER (PARTITION BY device_id, metric ORDER BY ts, reading_id) <= 200
), paced AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY device_id ORDER BY ts) + INTERVAL 24 HOURS AS ends_gap
    FROM (SELECT DISTINCT reading_id, device_id, ts, value, received_at FROM readings)
)
SELECT device_id, devices.device_id IS NOT NULL AS is_registered,
    count(reading_id) AS n_readings,
    count(reading_id) FILTER (isfinite(value) IS NOT true) AS n_missing,
    count(*) FILTER (ends_gap) AS n_gaps,
    count(*) FILTER (reading_id IN (SELECT reading_id FROM alerts)) AS n_alerts,
    max(received_at) AS last_received_at,
    CASE WHEN last_received_at IS NULL THEN 'never_seen'
        WHEN last_received_at + INTERVAL 24 HOURS < (SELECT max(received_at) FROM readings)
            THEN 'silent'
        ELSE 'active' END AS status
FROM paced FULL JOIN devices USING (device_id)
GROUP BY 1, 2
