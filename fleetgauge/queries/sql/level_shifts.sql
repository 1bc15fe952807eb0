WITH gauges AS (
    SELECT DISTINCT reading_id, device_id, metric, ts, value
    FROM readings JOIN metric_specs USING (metric)
    WHERE ts IS NOT NULL AND isfinite(value) AND kind = 'gauge'
), splits AS (
    SELECT device_id, metric,
        count(*) OVER series AS n_readings,
        reading_id AS shift_id,
        ts AS shift_ts,
        avg(value) OVER earlier AS mean_before,
        avg(value) OVER later AS mean_after,
        count(*) OVER earlier * count(*) OVER later / n_readings * (mean_before - mean_after) ** 2
            AS score
    FROM gauges JOIN metric_specs USING (metric)
    WHERE (value < min_valid AND NOT isnan(min_valid) OR value > max_valid) IS NOT true
    WINDOW series AS (PARTITION BY device_id, metric),
        earlier AS (series ORDER BY ts, reading_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        later AS (series ORDER BY ts, reading_id
            ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    QUALIFY least(count(*) OVER earlier, count(*) OVER later) >= 20
        AND min(value) OVER series < max(value) OVER series
), best AS (
    SELECT *
    FROM splits
    QUALIFY score >= max(score) OVER (PARTITION BY device_id, metric) * (1 - 1e-11)
)
SELECT *
FROM best
QUALIFY 1 = row_number() OVER (PARTITION BY device_id, metric ORDER BY shift_ts, shift_id)
