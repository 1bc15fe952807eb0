WITH usable AS (
    SELECT DISTINCT reading_id, device_id, metric, ts, value
    FROM readings
    WHERE ts IS NOT NULL AND isfinite(value)
)
SELECT ['site_model', 'site', 'model', 'fleet'][grouping(site_id, model) + 1] AS grain,
    metric, site_id, model,
    count(DISTINCT device_id) AS n_devices, count(*) AS n_readings,
    avg(value) AS mean_value, max(value) AS max_value
FROM usable LEFT JOIN devices USING (device_id)
GROUP BY metric, CUBE (site_id, model)
