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
)
SELECT reading_id, timed.device_id, ts, change_id,
    CASE is_delete WHEN true THEN 'deleted' WHEN false THEN 'registered' ELSE 'unknown' END
        AS status,
    CASE WHEN NOT is_delete THEN site_id END AS site_id,
    CASE WHEN NOT is_delete THEN model END AS model,
    CASE WHEN NOT is_delete THEN firmware END AS firmware
FROM timed
LEFT JOIN states ON states.device_id = timed.device_id AND coalesce(changed_at, '-infinity') <= ts
QUALIFY 1 = row_number() OVER (
    PARTITION BY reading_id ORDER BY changed_at DESC NULLS LAST, change_id DESC)
