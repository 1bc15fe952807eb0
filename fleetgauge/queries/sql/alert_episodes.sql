WITH usable AS (
    SELECT DISTINCT reading_id, device_id, metric, ts, value
    FROM readings
    WHERE ts IS NOT NULL AND isfinite(value)
), signals AS (
    SELECT r.*, rule_id, is_upper, severity,
        CASE WHEN if(is_upper, value > raise_level, value < raise_level) THEN true
            WHEN if(is_upper, value <= coalesce(clear_level, raise_level),
                value >= coalesce(clear_level, raise_level)) THEN false END AS raises
    FROM usable r
    LEFT JOIN devices d USING (device_id)
    JOIN alert_rules a ON a.metric = r.metric
    WHERE (a.model IS NULL OR a.model = d.model)
        AND NOT isnan(raise_level) AND NOT isnan(coalesce(clear_level, 0))
), stretches AS (
    -- A stretch runs up to and including a clearing reading, and holds one episode at most.
    SELECT *, count(*) FILTER (NOT raises) OVER (
        PARTITION BY rule_id, device_id ORDER BY ts DESC, reading_id DESC) AS stretch
    FROM signals
), raised AS (
    SELECT *
    FROM stretches
    QUALIFY bool_or(raises) OVER (PARTITION BY rule_id, device_id, stretch ORDER BY ts, reading_id)
)
SELECT rule_id, first(reading_id ORDER BY ts, reading_id) AS raised_id, device_id, severity,
    min(ts) AS raised_at,
    max(ts) FILTER (NOT raises) AS cleared_at,
    count(*) FILTER (raises IS NOT false) AS n_readings,
    if(is_upper, max(value), min(value)) AS peak_value
FROM raised
GROUP BY rule_id, device_id, severity, is_upper, stretch
