WITH temperatures AS (
    SELECT DISTINCT reading_id, device_id, site_id, date_trunc('hour', ts) AS hour, value
    FROM readings JOIN devices USING (device_id)
    WHERE metric = 'temperature' AND ts IS NOT NULL AND value BETWEEN -40 AND 125
        AND site_id IS NOT NULL
), levels AS (
    SELECT device_id, site_id, hour, median(value) AS level FROM temperatures GROUP BY ALL
), deviations AS (
    SELECT *, level - median(level) OVER peers AS deviation
    FROM levels
    WINDOW peers AS (PARTITION BY site_id, hour)
    QUALIFY count(*) OVER peers >= 3
)
SELECT device_id, hour::DATE AS reading_date, site_id,
    count(*) AS n_hours, avg(deviation) AS mean_deviation
FROM deviations
GROUP BY ALL
HAVING n_hours >= 4 AND abs(mean_deviation) > 2
