WITH hearings AS (
    SELECT gateway_id, device_id, max(rssi) AS rssi,
        count(*) OVER (PARTITION BY device_id, frame_no, payload) AS gateways_of_message,
        count(DISTINCT gateway_id) OVER (PARTITION BY device_id) AS gateways_of_device
    FROM uplinks
    GROUP BY gateway_id, device_id, frame_no, payload
)
SELECT gateway_id, count(*) AS n_messages, count(DISTINCT device_id) AS n_devices,
    avg(rssi) AS mean_rssi,
    count(*) FILTER (gateways_of_message = 1) AS n_sole_messages,
    count(DISTINCT device_id) FILTER (gateways_of_device = 1) AS n_dependent_devices
FROM hearings
GROUP BY gateway_id
