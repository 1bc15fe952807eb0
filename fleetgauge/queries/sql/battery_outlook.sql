WITH believed AS (
    SELECT DISTINCT reading_id, device_id, metric, ts, value, received_at
    FROM readings
    WHERE ts BETWEEN received_at - INTERVAL 30 DAYS AND received_at + INTERVAL 5 MINUTES
), marked AS (
    SELECT *,
        value - lag(value) OVER (PARTITION BY device_id ORDER BY ts, reading_id) > 30 AS is_swap
    FROM believed
    WHERE metric = 'battery' AND value BETWEEN 0 AND 100
), present AS (
    SELECT *
    FROM marked
    QUALIFY 0 = count(*) FILTER (is_swap) OVER (
        PARTITION BY device_id ORDER BY ts, reading_id
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT device_id, count(*) AS n_readings, min(ts) AS since_ts,
    last(value ORDER BY ts, reading_id) AS last_value,
    regr_slope(value, epoch_us(ts) / 86400e6) AS slope_per_day,
    CASE WHEN slope_per_day < -0.01 THEN -last_value / slope_per_day END AS days_left
FROM present
GROUP BY device_id
HAVING n_readings >= 5 AND max(ts) >= since_ts + INTERVAL 24 HOURS
