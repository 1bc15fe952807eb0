WITH RECURSIVE links AS (
    SELECT least(device_id, neighbor_id) AS a, greatest(device_id, neighbor_id) AS b,
        first(link_cost ORDER BY seen_at DESC, link_cost) AS cost
    FROM radio_links
    WHERE link_cost > 0 AND device_id <> neighbor_id
        AND device_id IN (SELECT device_id FROM devices)
        AND neighbor_id IN (SELECT device_id FROM devices)
    GROUP BY ALL
), both_ways AS (
    SELECT a, b, cost FROM links UNION ALL SELECT b, a, cost FROM links
), reaches (device_id, other_id) AS (
    SELECT device_id, device_id FROM devices
    UNION
    SELECT device_id, b FROM reaches JOIN both_ways ON a = other_id WHERE cost <= 30
)
SELECT r.device_id, min(other_id) AS island_id,
    count(*) AS n_devices, count(*) FILTER (is_gateway) AS n_gateways
FROM reaches r JOIN devices d ON d.device_id = other_id
GROUP BY r.device_id
