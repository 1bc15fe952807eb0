WITH measured AS (
    SELECT site_id, device_id, date_trunc('hour', ts) AS hour, avg(value) AS mean
    FROM (SELECT DISTINCT reading_id, device_id, metric, ts, value, received_at FROM readings)
    JOIN devices USING (device_id)
    WHERE metric = 'power' AND value BETWEEN 0 AND 5000 AND site_id IS NOT NULL
        AND ts BETWEEN received_at - INTERVAL 30 DAYS AND received_at + INTERVAL 5 MINUTES
    GROUP BY ALL
), gaps AS (
    SELECT *, date_diff('hour', hour, lead(hour) OVER by_time) AS apart,
        lead(mean) OVER by_time AS next_mean
    FROM measured
    WINDOW by_time AS (PARTITION BY device_id ORDER BY hour)
), per_meter AS (
    SELECT site_id, hour, mean, false AS is_bridged FROM measured
    UNION ALL
    SELECT site_id, hour + to_hours(step), mean + (next_mean - mean) * step / apart, true
    FROM gaps, range(1, 4) AS steps(step)
    WHERE step < apart AND apart <= 4
), per_site AS (
    SELECT site_id, hour, round(sum(mean), 6) AS demand, count(*) AS n_meters,
        count(*) FILTER (is_bridged) AS n_bridged
    FROM per_meter
    GROUP BY ALL
)
SELECT site_id, hour::DATE AS reading_date, hour AS peak_hour, demand AS peak_power,
    n_meters, n_bridged, avg(demand) OVER site_day / nullif(demand, 0) AS load_factor
FROM per_site
WINDOW site_day AS (PARTITION BY site_id, hour::DATE)
QUALIFY row_number() OVER (site_day ORDER BY demand DESC, hour) = 1
