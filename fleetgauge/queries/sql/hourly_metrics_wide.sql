WITH usable AS (
    SELECT DISTINCT reading_id, device_id, metric, ts, value
    FROM readings
    WHERE ts IS NOT NULL AND isfinite(value)
)
SELECT device_id, date_trunc('hour', ts) AS hour_start, count(*) AS n_readings,
    avg(value) FILTER (metric = 'temperature') AS temperature,
    avg(value) FILTER (metric = 'humidity') AS humidity,
    avg(value) FILTER (metric = 'battery') AS battery,
    avg(value) FILTER (metric = 'power') AS power,
    avg(value) FILTER (metric = 'pm25') AS pm25,
    avg(value) FILTER (metric = 'vibration') AS vibration
FROM usable
WHERE metric IN ('temperature', 'humidity', 'battery', 'power', 'pm25', 'vibration')
GROUP BY ALL
