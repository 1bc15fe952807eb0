WITH usable AS (
    SELECT DISTINCT reading_id, device_id, metric, ts, value
    FROM readings
    WHERE ts IS NOT NULL AND isfinite(value)
), zones AS (
    SELECT site_id,
        CASE WHEN time_zone IN (
                SELECT name FROM pg_timezone_names()
                WHERE name LIKE '%/%' AND name NOT LIKE 'SystemV/%')
            THEN time_zone ELSE 'UTC' END AS zone_used
    FROM sites
)
SELECT site_id, metric, timezone(zone_used, timezone('UTC', ts))::DATE AS local_date, zone_used,
    count(*) AS n_readings, min(value) AS min_value, max(value) AS max_value,
    avg(value) AS mean_value
FROM usable JOIN devices USING (device_id) JOIN zones USING (site_id)
GROUP BY ALL
