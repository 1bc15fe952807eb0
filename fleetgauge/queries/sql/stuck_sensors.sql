WITH gauges AS (
    SELECT DISTINCT reading_id, device_id, metric, ts, value
    FROM readings JOIN metric_specs USING (metric)
    WHERE ts IS NOT NULL AND isfinite(value) AND kind = 'gauge'
), runs AS (
    SELECT *,
        row_number() OVER series
            - row_number() OVER (PARTITION BY device_id, metric, value ORDER BY ts, reading_id)
            AS run_no,
        lead(ts) OVER series IS NULL AS is_last
    FROM gauges
    WINDOW series AS (PARTITION BY device_id, metric ORDER BY ts, reading_id)
)
SELECT first(reading_id ORDER BY ts, reading_id) AS first_id, device_id, metric,
    min(ts) AS first_ts, max(ts) AS last_ts, value, count(*) AS n_readings,
    bool_or(is_last) AS is_ongoing
FROM runs
GROUP BY device_id, metric, value, run_no
HAVING n_readings >= 6 AND last_ts >= first_ts + INTERVAL 6 HOURS
