WITH states AS (
    SELECT device_id, NULL::TIMESTAMP AS changed_at, NULL::BIGINT AS change_id, false AS is_delete,
        site_id, model, firmware
    FROM devices
    UNION
    SELECT device_id, changed_at, change_id, is_delete, site_id, model, firmware
    FROM device_changes
)
SELECT device_id, site_id, model, firmware, changed_at
FROM states
QUALIFY NOT is_delete AND 1 = row_number() OVER (
    PARTITION BY device_id ORDER BY changed_at DESC NULLS LAST, change_id DESC)
