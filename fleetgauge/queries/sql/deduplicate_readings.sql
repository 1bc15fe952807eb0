SELECT reading_id, device_id, metric, ts, value, props, received_at, count(*) AS n_deliveries
FROM readings
GROUP BY ALL
