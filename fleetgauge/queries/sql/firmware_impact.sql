WITH timed AS (
    SELECT DISTINCT reading_id, device_id, metric, ts, value, received_at
    FROM readings
    WHERE ts IS NOT NULL
), states AS (
    SELECT device_id, NULL::TIMESTAMP AS changed_at, NULL::BIGINT AS change_id, false AS is_delete,
        site_id, model, firmware
    FROM devices
    UNION
    SELECT device_id, changed_at, change_id, is_delete, site_id, model, firmware
    FROM device_changes
), upgrades AS (
    SELECT device_id, changed_at, change_id,
        lag(firmware) OVER by_time AS from_firmware, firmware AS to_firmware
    FROM states
    WINDOW by_time AS (PARTITION BY device_id ORDER BY changed_at NULLS FIRST, change_id)
    QUALIFY from_firmware <> to_firmware AND NOT is_delete AND NOT lag(is_delete) OVER by_time
)
SELECT from_firmware, to_firmware, count(DISTINCT change_id) AS n_upgrades,
    count(*) FILTER (ts < changed_at) AS n_before,
    count(*) FILTER (ts >= changed_at) AS n_after,
    avg(if(isfinite(value), 0, 1)) FILTER (ts < changed_at) AS missing_before,
    avg(if(isfinite(value), 0, 1)) FILTER (ts >= changed_at) AS missing_after
FROM upgrades u
LEFT JOIN timed r ON r.device_id = u.device_id
    AND ts >= changed_at - INTERVAL 48 HOURS AND ts < changed_at + INTERVAL 48 HOURS
GROUP BY ALL
