WITH steps AS (
    SELECT *, (frame_no + 65536
        - lag(frame_no) OVER (PARTITION BY device_id ORDER BY received_at, uplink_id)
    ) % 65536 AS step
    FROM (SELECT DISTINCT uplink_id, device_id, received_at, frame_no FROM uplinks)
    WHERE frame_no BETWEEN 0 AND 65535
)
SELECT device_id, received_at::DATE AS received_date,
    count(*) FILTER (step IS DISTINCT FROM 0) AS n_frames,
    count(*) FILTER (step = 0) AS n_copies,
    sum(if(step BETWEEN 1 AND 1000, step - 1, 0))::BIGINT AS n_lost,
    count(*) FILTER (step > 1000) AS n_restarts,
    n_lost / nullif(n_lost + n_frames, 0) AS loss_rate
FROM steps
GROUP BY device_id, received_date
