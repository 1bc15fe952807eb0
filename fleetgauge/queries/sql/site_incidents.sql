WITH usable AS (
    SELECT DISTINCT reading_id, device_id, metric, ts, value
    FROM readings
    WHERE ts IS NOT NULL AND isfinite(value)
), alerts AS (
    SELECT *
    FROM usable
    QUALIFY value > 200
        AND lag(value, 1, 0) OVER (PARTITION BY device_id, metric ORDER BY ts, reading_id) <= 200
), marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY site_id ORDER BY ts) + INTERVAL 30 MINUTES AS starts
    FROM alerts JOIN devices USING (device_id)
    WHERE site_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY site_id ORDER BY ts) AS incident_no
    FROM marked
)
SELECT site_id, min(ts) AS started_at, max(ts) AS ended_at,
    count(*) AS n_alerts, count(DISTINCT device_id) AS n_devices,
    first(device_id ORDER BY ts, reading_id) AS first_device_id
FROM numbered
GROUP BY site_id, incident_no
HAVING n_devices >= 2
