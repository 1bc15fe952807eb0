WITH believed AS (
    SELECT DISTINCT reading_id, device_id, metric, ts, value, received_at
    FROM readings
    WHERE ts BETWEEN received_at - INTERVAL 30 DAYS AND received_at + INTERVAL 5 MINUTES
), silences AS (
    SELECT site_id, ts AS since, lead(ts) OVER (PARTITION BY device_id ORDER BY ts) AS until
    FROM believed JOIN devices USING (device_id)
    WHERE site_id IS NOT NULL
    QUALIFY until > since + INTERVAL 24 HOURS
), moments AS (
    SELECT site_id, moment,
        (SELECT count(*) FROM devices d WHERE d.site_id = m.site_id) AS n_devices,
        (SELECT count(*) FROM silences s
            WHERE s.site_id = m.site_id AND since <= moment AND moment < until) AS n_silent
    FROM (SELECT DISTINCT site_id, unnest([since, until]) AS moment FROM silences) m
), judged AS (
    SELECT *, n_silent >= 2 AND 2 * n_silent >= n_devices AS is_out,
        min(moment) FILTER (NOT is_out) OVER (PARTITION BY site_id ORDER BY moment DESC)
            AS outage_end
    FROM moments
)
SELECT site_id, min(moment) AS outage_start, outage_end, n_devices, max(n_silent) AS peak_silent
FROM judged
WHERE is_out
GROUP BY ALL
