WITH temperatures AS (
    SELECT DISTINCT reading_id, device_id, site_id, date_trunc('hour', ts) AS hour, value
    FROM readings JOIN devices USING (device_id)
    WHERE metric = 'temperature' AND ts IS NOT NULL AND value BETWEEN -40 AND 125
        AND site_id IS NOT NULL
), means AS (
    SELECT device_id, site_id, hour, avg(value) AS mean FROM temperatures GROUP BY ALL
)
SELECT a.device_id AS device_a, b.device_id AS device_b, site_id,
    count(*) AS n_hours, corr(a.mean, b.mean) AS correlation
FROM means a JOIN means b USING (site_id, hour)
WHERE a.device_id < b.device_id
GROUP BY ALL
HAVING n_hours >= 24 AND correlation >= 0.8
    AND least(max(a.mean) - min(a.mean), max(b.mean) - min(b.mean)) >= 0.000001
