WITH usable AS (
    SELECT DISTINCT reading_id, device_id, metric, ts, value
    FROM readings
    WHERE ts IS NOT NULL AND isfinite(value)
)
SELECT t.reading_id, t.device_id, t.ts, t.value AS temperature,
    h.reading_id AS humidity_id, h.ts AS humidity_ts, h.value AS humidity
FROM (FROM usable WHERE metric = 'temperature') t
LEFT JOIN (FROM usable WHERE metric = 'humidity') h
    ON h.device_id = t.device_id
    AND h.ts BETWEEN t.ts - INTERVAL 5 MINUTES AND t.ts + INTERVAL 5 MINUTES
QUALIFY 1 = row_number() OVER (
    PARTITION BY t.reading_id ORDER BY abs(epoch_us(h.ts) - epoch_us(t.ts)), h.ts, h.reading_id)
