WITH matched AS (
    SELECT r.*, calibration_id, coalesce(gain, 1) * value + coalesce(bias, 0) AS corrected
    FROM readings r
    LEFT JOIN calibrations c
        ON c.device_id = r.device_id AND c.metric = r.metric AND valid_from <= ts
    QUALIFY 1 = row_number() OVER (
        PARTITION BY reading_id ORDER BY valid_from DESC, calibration_id DESC)
)
SELECT reading_id, device_id, metric, ts, value, calibration_id,
    CASE WHEN isfinite(corrected) THEN corrected END AS calibrated_value
FROM matched
