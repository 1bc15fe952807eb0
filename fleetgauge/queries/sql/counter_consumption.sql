WITH usable AS (
    SELECT DISTINCT reading_id, device_id, metric, ts, value
    FROM readings
    WHERE ts IS NOT NULL AND isfinite(value)
), steps AS (
    SELECT *, lag(value) OVER (PARTITION BY device_id, metric ORDER BY ts, reading_id) AS before
    FROM usable JOIN metric_specs USING (metric)
    WHERE kind = 'counter' AND value >= 0
)
SELECT device_id, metric, ts::DATE AS reading_date,
    count(*) AS n_steps,
    count(*) FILTER (value < before) AS n_resets,
    sum(CASE WHEN value < before THEN value ELSE value - before END) AS consumption
FROM steps
WHERE before IS NOT NULL
GROUP BY ALL
