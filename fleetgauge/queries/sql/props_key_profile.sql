WITH parsed AS (
    SELECT DISTINCT reading_id, device_id, received_at,
        -- DuckDB also accepts trailing commas, NaN and Infinity, which aren't JSON.
        CASE WHEN json_valid(props) AND regexp_matches(props, '^\s*\{') AND NOT regexp_matches(
            regexp_replace(props, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf')
        THEN props END AS doc
    FROM readings
), keys AS (
    SELECT *, unnest(list_distinct(json_keys(doc))) AS prop_key FROM parsed
), typed AS (
    SELECT *, json_type(doc, '/' || replace(replace(prop_key, '~', '~0'), '/', '~1')) AS kind
    FROM keys
)
SELECT prop_key,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_type,
    count(*) AS n_readings,
    count(DISTINCT device_id) AS n_devices,
    min(received_at) AS first_received_at,
    max(received_at) AS last_received_at
FROM typed
GROUP BY ALL
