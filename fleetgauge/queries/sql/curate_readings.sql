WITH parsed AS (
    SELECT DISTINCT reading_id, device_id, metric, ts, value,
        -- DuckDB also accepts trailing commas, NaN and Infinity, which aren't JSON.
        CASE WHEN json_valid(props) AND regexp_matches(props, '^\s*\{') AND NOT regexp_matches(
            regexp_replace(props, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf')
        THEN props END AS doc
    FROM readings
    WHERE ts IS NOT NULL
)
SELECT reading_id, device_id, metric, ts, value, ts::DATE AS reading_date,
    CASE WHEN json_type(doc, '$.rssi') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(doc ->> '$.rssi' AS INTEGER) END AS rssi,
    CASE WHEN json_type(doc, '$.quality') = 'VARCHAR' THEN doc ->> '$.quality' END AS quality,
    site_id, model
FROM parsed LEFT JOIN devices USING (device_id)
