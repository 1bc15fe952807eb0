SELECT DISTINCT work_order_id, reading_id, w.device_id, opened_at, metric, ts, value
FROM work_orders w
LEFT JOIN readings r
    ON r.device_id = w.device_id AND received_at BETWEEN opened_at - INTERVAL 6 HOURS AND opened_at
WHERE kind = 'failure'
