WITH gauges AS (
    SELECT DISTINCT reading_id, device_id, metric, ts, value
    FROM readings JOIN metric_specs USING (metric)
    WHERE ts IS NOT NULL AND isfinite(value) AND kind = 'gauge'
), weighted AS (
    SELECT now.*, past.value AS past_value,
        0.5 ** ((epoch_us(now.ts) - epoch_us(past.ts)) / 21600e6) AS weight
    FROM gauges now JOIN gauges past USING (device_id, metric)
    WHERE past.ts < now.ts OR past.ts = now.ts AND past.reading_id <= now.reading_id
)
SELECT reading_id, device_id, metric, ts, value, sum(weight * past_value) / sum(weight) AS smoothed
FROM weighted
GROUP BY ALL
