WITH usable AS (
    SELECT DISTINCT reading_id, device_id, metric, ts, value
    FROM readings
    WHERE ts IS NOT NULL AND isfinite(value)
), held AS (
    SELECT *, least(lead(ts) OVER series, ts + INTERVAL 6 HOURS) AS held_until
    FROM usable
    WINDOW series AS (PARTITION BY device_id, metric ORDER BY ts, reading_id)
    QUALIFY lead(ts) OVER series IS NOT NULL
), dated AS (
    SELECT *, ts::DATE + unnest([0, 1]) AS reading_date FROM held
), pieces AS (
    SELECT *, epoch_us(least(held_until, reading_date + INTERVAL 1 DAY))
        - epoch_us(greatest(ts, reading_date::TIMESTAMP)) AS micros
    FROM dated
)
SELECT device_id, metric, reading_date,
    sum(micros) / 1e6 AS covered_seconds, sum(value * micros) / sum(micros) AS weighted_mean
FROM pieces
WHERE micros > 0
GROUP BY ALL
