WITH planned AS (
    SELECT device_id, report_seconds * 1000000::BIGINT AS slot_micros,
        (SELECT epoch_us(min(received_at)::DATE) FROM readings) AS start,
        (SELECT max(received_at)::DATE - min(received_at)::DATE + 1 FROM readings)
            * 86400 // report_seconds AS n_slots
    FROM devices
    WHERE report_seconds > 0
), bounds AS (
    -- The filled slots, and one slot just outside the period at either end.
    SELECT device_id, n_slots, (epoch_us(ts) - start) // slot_micros AS slot
    FROM readings JOIN planned USING (device_id)
    WHERE isfinite(value) AND epoch_us(ts) >= start AND slot < n_slots
    UNION
    SELECT device_id, n_slots, unnest([-1, n_slots]) FROM planned
), lapses AS (
    SELECT *, slot - lag(slot) OVER (PARTITION BY device_id ORDER BY slot) - 1 AS lapse FROM bounds
)
SELECT device_id, n_slots, count(*) - 2 AS n_filled, n_filled / nullif(n_slots, 0) AS availability,
    max(lapse) AS longest_lapse
FROM lapses
GROUP BY device_id, n_slots
