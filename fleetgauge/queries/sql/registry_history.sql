WITH states AS (
    SELECT device_id, NULL::TIMESTAMP AS changed_at, NULL::BIGINT AS change_id, false AS is_delete,
        site_id, model, firmware
    FROM devices
    UNION
    SELECT device_id, changed_at, change_id, is_delete, site_id, model, firmware
    FROM device_changes
), deciding AS (
    SELECT *, CASE WHEN NOT is_delete THEN (site_id, model, firmware) END AS content
    FROM states
    QUALIFY 1 = row_number() OVER (PARTITION BY device_id, changed_at ORDER BY change_id DESC)
), starts AS (
    SELECT *
    FROM deciding
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY device_id ORDER BY changed_at NULLS FIRST)
)
SELECT device_id, (count(*) FILTER (NOT is_delete) OVER by_time)::INTEGER AS version_no,
    site_id, model, firmware, changed_at AS valid_from, lead(changed_at) OVER by_time AS valid_to
FROM starts
WINDOW by_time AS (PARTITION BY device_id ORDER BY changed_at NULLS FIRST)
QUALIFY NOT is_delete
