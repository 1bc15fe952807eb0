WITH usable AS (
    SELECT DISTINCT reading_id, device_id, metric, ts, value
    FROM readings
    WHERE ts IS NOT NULL AND isfinite(value)
), points AS (
    SELECT device_id, metric, ts, arg_max(value, reading_id) AS value FROM usable GROUP BY ALL
), grid AS (
    SELECT DISTINCT device_id, metric,
        date_trunc('hour', ts) + to_hours(unnest(range(8))) AS grid_ts
    FROM points
)
SELECT g.device_id, g.metric, grid_ts, a.value AS held_value,
    CASE WHEN a.ts = b.ts THEN a.value
        ELSE a.value + (b.value - a.value)
            * ((epoch_us(grid_ts) - epoch_us(a.ts)) / (epoch_us(b.ts) - epoch_us(a.ts)))
        END AS linear_value,
    a.ts = b.ts AS is_observed
FROM grid g
ASOF JOIN points a ON a.device_id = g.device_id AND a.metric = g.metric AND grid_ts >= a.ts
ASOF JOIN points b ON b.device_id = g.device_id AND b.metric = g.metric AND grid_ts <= b.ts
WHERE b.ts <= a.ts + INTERVAL 6 HOURS
