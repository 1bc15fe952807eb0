WITH cleaned AS (
    SELECT DISTINCT reading_id, device_id, ts, value, received_at,
        translate(trim(metric, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS metric
    FROM readings
)
SELECT reading_id, cleaned.device_id, cleaned.metric,
    CASE WHEN ts IS NULL THEN 'no_time'
        WHEN ts NOT BETWEEN received_at - INTERVAL 30 DAYS AND received_at + INTERVAL 5 MINUTES
            THEN 'bad_clock'
        WHEN devices.device_id IS NULL THEN 'unknown_device'
        WHEN metric_specs.metric IS NULL THEN 'unknown_metric'
        WHEN value IS NULL OR NOT isfinite(value) THEN 'no_value'
        WHEN value < min_valid AND NOT isnan(min_valid) OR value > max_valid THEN 'out_of_range'
        ELSE 'ok' END AS verdict
FROM cleaned
LEFT JOIN devices ON devices.device_id = cleaned.device_id
LEFT JOIN metric_specs ON metric_specs.metric = cleaned.metric
