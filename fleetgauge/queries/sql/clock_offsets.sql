WITH deliveries AS (
    SELECT device_id, (epoch_us(max(ts)) - epoch_us(received_at)) / 1e6 AS ahead
    FROM readings
    WHERE ts IS NOT NULL
    GROUP BY device_id, received_at
)
SELECT device_id, count(*) AS n_deliveries,
    list(ahead ORDER BY ahead)[(count(*) * 80 + 99) // 100] AS offset_seconds
FROM deliveries
GROUP BY device_id
HAVING n_deliveries >= 5 AND abs(offset_seconds) > 60
