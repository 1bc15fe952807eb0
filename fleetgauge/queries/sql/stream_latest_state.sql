SELECT device_id, metric,
    last(r.reading_id ORDER BY r.ts, r.reading_id) AS reading_id,
    max(r.ts) AS ts,
    last(r.value ORDER BY r.ts, r.reading_id) AS value,
    max(r.ts) FILTER (isfinite(r.value)) AS good_ts,
    last(r.value ORDER BY r.ts, r.reading_id) FILTER (isfinite(r.value)) AS good_value
FROM readings r
WHERE r.ts <= received_at + INTERVAL 5 MINUTES
GROUP BY device_id, metric
