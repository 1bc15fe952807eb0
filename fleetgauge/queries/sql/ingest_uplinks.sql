WITH messages AS (
    SELECT uplink_id, device_id, gateway_id,
        -- DuckDB also accepts trailing commas, NaN and Infinity, which aren't JSON.
        CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') AND NOT regexp_matches(
            regexp_replace(payload, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf')
        THEN payload END AS doc
    FROM uplinks
    QUALIFY 1 = row_number() OVER (
        PARTITION BY device_id, frame_no, payload ORDER BY received_at, uplink_id)
), timed AS (
    SELECT *, CASE WHEN json_type(doc, '$.ts') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(doc ->> '$.ts' AS BIGINT) END AS millis
    FROM messages
), samples AS (
    SELECT *,
        unnest(doc -> '$.samples[*]') AS element,
        unnest(range(json_array_length(doc, '$.samples')::BIGINT))::INTEGER AS sample_no
    FROM timed
    WHERE millis BETWEEN 0 AND 4102444800000 AND json_type(doc, '$.samples') = 'ARRAY'
)
SELECT uplink_id, sample_no, device_id, gateway_id,
    element ->> '$.metric' AS metric,
    make_timestamp(millis * 1000) AS ts,
    CASE WHEN (element ->> '$.unit') = 'F' THEN ((element ->> '$.value')::DOUBLE - 32) / 1.8
        ELSE (element ->> '$.value')::DOUBLE END AS value
FROM samples
WHERE json_type(element, '$.metric') = 'VARCHAR'
    AND json_type(element, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
