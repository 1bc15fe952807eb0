WITH gone AS (
    SELECT device_id FROM device_changes
    GROUP BY device_id
    HAVING last(is_delete ORDER BY changed_at, change_id)
), all_rows AS (
    SELECT 'readings' AS table_name, device_id, NULL AS neighbor_id, NULL AS gateway_id
    FROM readings
    UNION ALL SELECT 'uplinks', device_id, NULL, gateway_id FROM uplinks
    UNION ALL SELECT 'calibrations', device_id, NULL, NULL FROM calibrations
    UNION ALL SELECT 'work_orders', device_id, NULL, NULL FROM work_orders
    UNION ALL SELECT 'radio_links', device_id, neighbor_id, NULL FROM radio_links
), judged AS (
    SELECT *, (device_id IN (FROM gone) OR neighbor_id IN (FROM gone)) IS NOT TRUE AS stays,
        gateway_id IN (FROM gone) AS is_masked
    FROM all_rows
)
SELECT table_name, device_id, count(*) AS n_before, count(*) FILTER (stays) AS n_after,
    count(*) FILTER (stays AND is_masked) AS n_masked
FROM judged
GROUP BY ALL
