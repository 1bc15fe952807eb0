WITH kept AS (
    SELECT DISTINCT reading_id, device_id, metric, ts, value
    FROM readings
    WHERE ts BETWEEN received_at - INTERVAL 30 DAYS AND received_at + INTERVAL 5 MINUTES
), switches AS (
    FROM kept
    WHERE metric = 'running' AND value IN (0, 1)
    QUALIFY value != lag(value, 1, 0) OVER (PARTITION BY device_id ORDER BY ts, reading_id)
), runs AS (
    SELECT reading_id AS start_id, device_id, ts AS started_at,
        lead(ts) OVER (PARTITION BY device_id ORDER BY ts, reading_id) AS stopped_at
    FROM switches
    QUALIFY value = 1
)
SELECT start_id, r.device_id, started_at, stopped_at,
    (epoch_us(stopped_at) - epoch_us(started_at)) / 1e6 AS run_seconds,
    count(*) FILTER (metric = 'vibration' AND value BETWEEN 0 AND 80) AS n_vibration,
    sqrt(avg(value * value) FILTER (metric = 'vibration' AND value BETWEEN 0 AND 80))
        AS rms_vibration,
    max(value) FILTER (metric = 'temperature' AND value BETWEEN -40 AND 125) AS max_temperature
FROM runs r
LEFT JOIN kept k ON k.device_id = r.device_id
    AND ts BETWEEN started_at AND coalesce(stopped_at, 'infinity')
GROUP BY ALL
