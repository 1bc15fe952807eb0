SELECT DISTINCT reading_id, readings.device_id, metric, ts, value,
    devices.device_id IS NOT NULL AS is_registered, model, devices.site_id, site_name, time_zone
FROM readings
LEFT JOIN devices ON devices.device_id = readings.device_id
LEFT JOIN sites ON sites.site_id = devices.site_id
