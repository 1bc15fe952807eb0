WITH marked AS (
    SELECT *, opened_at > INTERVAL 24 HOURS
        + lag(opened_at) OVER (PARTITION BY device_id ORDER BY opened_at) AS is_new
    FROM work_orders
    WHERE kind = 'failure' AND device_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY device_id ORDER BY opened_at) AS number
    FROM marked
), failures AS (
    SELECT device_id, number,
        CASE WHEN count(closed_at) = count(*)
            THEN epoch(max(closed_at) FILTER (closed_at >= opened_at) - min(opened_at)) / 3600
            END AS hours
    FROM numbered
    GROUP BY device_id, number
)
SELECT nullif(lower(trim(model)), '') AS model, count(DISTINCT device_id) AS n_devices,
    count(DISTINCT failures.device_id) AS n_failed_devices,
    count(number) AS n_failures, avg(hours) AS mean_repair_hours
FROM devices FULL JOIN failures USING (device_id)
GROUP BY 1
