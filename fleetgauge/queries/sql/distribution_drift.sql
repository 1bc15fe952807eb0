WITH served AS (
    SELECT metric, model, received_at::DATE + later::INTEGER AS received_date, value,
        (later = 0)::INTEGER AS of_day
    FROM (SELECT DISTINCT reading_id, device_id, metric, value, received_at FROM readings)
    LEFT JOIN devices USING (device_id), range(8) AS days(later)
    WHERE isfinite(value)
), shares AS (
    SELECT metric, model, received_date,
        sum(of_day) OVER whole AS n_day, sum(1 - of_day) OVER whole AS n_baseline,
        sum(of_day) OVER up_to AS day_so_far, sum(1 - of_day) OVER up_to AS baseline_so_far
    FROM served
    WINDOW whole AS (PARTITION BY metric, model, received_date),
        up_to AS (PARTITION BY metric, model, received_date ORDER BY value)
)
SELECT metric, model, received_date, n_day::BIGINT AS n_day, n_baseline::BIGINT AS n_baseline,
    max(abs(day_so_far / n_day - baseline_so_far / n_baseline)) AS distance,
    distance > 1.63 * sqrt(1 / n_day + 1 / n_baseline) AS is_drifted
FROM shares
WHERE least(n_day, n_baseline) >= 30
GROUP BY metric, model, received_date, n_day, n_baseline
