WITH editions AS (
    SELECT edition_date, row_number() OVER (ORDER BY edition_date) AS edition_no
    FROM (
        SELECT received_at::DATE AS edition_date FROM readings
        UNION SELECT received_at::DATE FROM device_changes
    )
), placed AS (
    SELECT edition_no, reading_id, metric, ts::DATE AS reading_date, value,
        CASE WHEN change_id IS NULL THEN d.site_id WHEN NOT is_delete THEN c.site_id END AS site_id
    FROM (SELECT DISTINCT * EXCLUDE props FROM readings WHERE ts IS NOT NULL AND isfinite(value)) r
    JOIN editions ON r.received_at::DATE <= edition_date
    LEFT JOIN devices d ON d.device_id = r.device_id
    LEFT JOIN device_changes c
        ON c.device_id = r.device_id AND changed_at <= ts AND c.received_at::DATE <= edition_date
    QUALIFY row_number()
        OVER (PARTITION BY edition_no, reading_id ORDER BY changed_at DESC, change_id DESC) = 1
), sets AS (
    SELECT site_id, metric, reading_date, edition_no, list(reading_id ORDER BY reading_id) AS ids,
        avg(value) AS mean_value
    FROM placed
    WHERE site_id IS NOT NULL
    GROUP BY ALL
)
SELECT site_id, metric, reading_date, edition_date,
    (row_number() OVER (PARTITION BY site_id, metric, reading_date ORDER BY edition_date))::INTEGER
        AS revision_no,
    coalesce(len(sets.ids), 0) AS n_readings, sets.mean_value
FROM sets
FULL JOIN (SELECT * REPLACE (edition_no + 1 AS edition_no) FROM sets) earlier
    USING (site_id, metric, reading_date, edition_no)
JOIN editions USING (edition_no)
WHERE sets.ids IS DISTINCT FROM earlier.ids
