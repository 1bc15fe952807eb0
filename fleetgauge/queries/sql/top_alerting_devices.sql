WITH usable AS (
    SELECT DISTINCT reading_id, device_id, metric, ts, value
    FROM readings
    WHERE ts IS NOT NULL AND isfinite(value)
), alerts AS (
    SELECT *
    FROM usable
    QUALIFY value > 200
        AND lag(value, 1, 0) OVER (PARTITION BY device_id, metric ORDER BY ts, reading_id) <= 200
), counts AS (
    SELECT site_id, date_trunc('week', ts)::DATE AS week_start, device_id, count(*) AS n_alerts
    FROM alerts JOIN devices USING (device_id)
    WHERE site_id IS NOT NULL
    GROUP BY ALL
)
SELECT site_id, week_start,
    (row_number() OVER (site_week ORDER BY n_alerts DESC, device_id))::INTEGER AS rank_no,
    device_id, n_alerts, n_alerts / sum(n_alerts) OVER site_week AS alert_share
FROM counts
WINDOW site_week AS (PARTITION BY site_id, week_start)
QUALIFY rank_no <= 3
