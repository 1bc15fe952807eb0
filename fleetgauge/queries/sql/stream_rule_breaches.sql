SELECT DISTINCT reading_id, rule_id, device_id, r.metric, ts, value, severity, site_id
FROM readings r
LEFT JOIN devices d USING (device_id)
JOIN alert_rules a ON a.metric = r.metric
WHERE (a.model IS NULL OR a.model = d.model)
    AND isfinite(value) AND NOT isnan(raise_level)
    AND if(is_upper, value > raise_level, value < raise_level)
