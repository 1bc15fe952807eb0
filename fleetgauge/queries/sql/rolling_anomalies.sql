WITH gauges AS (
    SELECT DISTINCT reading_id, device_id, metric, ts, value
    FROM readings JOIN metric_specs USING (metric)
    WHERE ts IS NOT NULL AND isfinite(value) AND kind = 'gauge'
)
SELECT *,
    count(*) OVER baseline AS n_baseline,
    avg(value) OVER baseline AS baseline_mean,
    stddev_samp(value) OVER baseline AS baseline_stddev,
    (value - baseline_mean) / nullif(baseline_stddev, 0) AS z_score
FROM gauges
WINDOW baseline AS (
    PARTITION BY device_id, metric ORDER BY ts
    RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
QUALIFY n_baseline >= 8 AND min(value) OVER baseline < max(value) OVER baseline AND abs(z_score) > 4
