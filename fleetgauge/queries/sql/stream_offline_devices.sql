SELECT device_id, received_at AS last_heard_at, received_at + INTERVAL 24 HOURS AS offline_at,
    lead(received_at) OVER (PARTITION BY device_id ORDER BY received_at) AS back_at
FROM (SELECT DISTINCT device_id, received_at FROM readings)
QUALIFY coalesce(back_at, (SELECT max(received_at) FROM readings)) > offline_at
