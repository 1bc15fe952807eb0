WITH believed AS (
    SELECT DISTINCT reading_id, device_id, metric, ts, value, received_at
    FROM readings
    WHERE ts BETWEEN received_at - INTERVAL 30 DAYS AND received_at + INTERVAL 5 MINUTES
), delivered AS (
    SELECT *, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS lag,
        ts < max(ts) OVER (
            PARTITION BY device_id, metric ORDER BY received_at
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS is_overtaken
    FROM believed
)
SELECT model, received_at::DATE AS received_date,
    count(*) AS n_readings,
    count(*) FILTER (is_overtaken) AS n_out_of_order,
    list(lag ORDER BY lag)[(count(*) * 50 + 99) // 100] AS p50_seconds,
    list(lag ORDER BY lag)[(count(*) * 99 + 99) // 100] AS p99_seconds,
    max(lag) AS max_seconds
FROM delivered LEFT JOIN devices USING (device_id)
GROUP BY model, received_date
