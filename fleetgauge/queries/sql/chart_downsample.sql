WITH usable AS (
    SELECT DISTINCT reading_id, device_id, metric, ts, value
    FROM readings
    WHERE ts IS NOT NULL AND isfinite(value)
)
SELECT *,
    1 = row_number() OVER (piece ORDER BY ts, reading_id) AS is_first,
    1 = row_number() OVER (piece ORDER BY ts DESC, reading_id DESC) AS is_last,
    1 = row_number() OVER (piece ORDER BY value, ts, reading_id) AS is_min,
    1 = row_number() OVER (piece ORDER BY value DESC, ts, reading_id) AS is_max
FROM usable
WINDOW piece AS (PARTITION BY device_id, metric, ts::DATE)
QUALIFY is_first OR is_last OR is_min OR is_max
