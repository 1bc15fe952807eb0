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
), routes (device_id, route) USING KEY (device_id) AS (
    -- A route is [total cost, hops, gateway, next hop], and lists compare in that order.
    SELECT device_id, [0, 0, device_id, NULL] FROM devices WHERE is_gateway
    UNION ALL
    SELECT b, min([r.route[1] + cost, r.route[2] + 1, r.route[3], a]) AS offer
    FROM routes r
    JOIN both_ways ON a = r.device_id
    LEFT JOIN recurring.routes known ON known.device_id = b
    GROUP BY b, known.route
    HAVING known.route IS NULL OR offer < known.route
), passes (sender_id, device_id) AS (
    SELECT device_id, device_id FROM routes
    UNION ALL
    SELECT sender_id, route[4] FROM passes JOIN routes USING (device_id)
)
SELECT device_id, route[3] AS gateway_id, route[2]::INTEGER AS n_hops, count(*) - 1 AS n_dependents
FROM routes JOIN passes USING (device_id)
GROUP BY ALL
