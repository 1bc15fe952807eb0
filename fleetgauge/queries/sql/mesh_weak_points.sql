WITH RECURSIVE sighted AS (
    SELECT device_id AS a, neighbor_id AS b
    FROM radio_links
    WHERE link_cost > 0 AND a != b
        AND a IN (SELECT device_id FROM devices) AND b IN (SELECT device_id FROM devices)
), links AS (
    SELECT a, b FROM sighted UNION SELECT b, a FROM sighted
), served(removed, device_id) AS (
    SELECT removed, device_id
    FROM devices, (SELECT device_id AS removed FROM devices UNION ALL SELECT NULL)
    WHERE is_gateway AND device_id IS DISTINCT FROM removed
    UNION
    SELECT removed, b FROM served JOIN links ON a = device_id WHERE b IS DISTINCT FROM removed
), reached AS (
    SELECT device_id FROM served WHERE removed IS NULL
), depends AS (
    SELECT other.device_id AS removed, own.device_id
    FROM reached own JOIN reached other ON own.device_id != other.device_id
    EXCEPT
    FROM served
), weak AS (
    SELECT removed, count(*) AS n FROM depends GROUP BY removed
)
SELECT d.device_id, d.device_id IN (FROM reached) AS is_served,
    coalesce(any_value(own.n), 0) AS n_dependents, count(above.removed) AS n_weak_points,
    arg_min(above.removed, above.n) AS nearest_weak_id
FROM devices d
LEFT JOIN weak own ON own.removed = d.device_id
LEFT JOIN depends ON depends.device_id = d.device_id
LEFT JOIN weak above ON above.removed = depends.removed
GROUP BY d.device_id
