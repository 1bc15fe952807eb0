WITH parsed AS (
    SELECT DISTINCT reading_id,
        -- DuckDB also accepts trailing commas, NaN and Infinity, which aren't JSON.
        CASE WHEN json_valid(props) AND regexp_matches(props, '^\s*\{') AND NOT regexp_matches(
            regexp_replace(props, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf')
        THEN props END AS doc
    FROM readings
)
SELECT reading_id, doc IS NOT NULL AS is_parsed,
    CASE WHEN json_type(doc, '$.rssi') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(doc ->> '$.rssi' AS INTEGER) END AS rssi,
    CASE WHEN json_type(doc, '$.quality') = 'VARCHAR' THEN doc ->> '$.quality' END AS quality,
    CASE WHEN json_type(doc, '$.diag.reboots') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(doc ->> '$.diag.reboots' AS INTEGER) END AS reboots,
    CASE WHEN json_type(doc, '$.diag.codes') = 'ARRAY'
            AND list_has_all(['VARCHAR'], json_type(doc, '$.diag.codes[*]'))
        THEN doc ->> '$.diag.codes[*]' END AS codes
FROM parsed
