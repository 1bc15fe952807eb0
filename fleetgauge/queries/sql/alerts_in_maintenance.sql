WITH usable AS (
    SELECT DISTINCT reading_id, device_id, metric, ts, value
    FROM readings
    WHERE ts IS NOT NULL AND isfinite(value)
), alerts AS (
    SELECT *
    FROM usable
    QUALIFY value > 200
        AND lag(value, 1, 0) OVER (PARTITION BY device_id, metric ORDER BY ts, reading_id) <= 200
)
SELECT reading_id, a.device_id, metric, ts, value,
    count(w.work_order_id) AS n_orders,
    first(w.work_order_id ORDER BY opened_at, w.work_order_id) AS work_order_id,
    count(w.work_order_id) > 0 AS is_suppressed
FROM alerts a
LEFT JOIN work_orders w
    ON w.device_id = a.device_id AND opened_at <= ts AND ts < coalesce(closed_at, 'infinity')
GROUP BY ALL
