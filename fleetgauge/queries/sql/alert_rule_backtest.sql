WITH watched AS (
    SELECT rule_id, device_id, received_at,
        NOT isnan(raise_level) AND if(is_upper, value > raise_level, value < raise_level)
            AS is_breach
    FROM readings
    LEFT JOIN devices d USING (device_id)
    JOIN alert_rules r USING (metric)
    WHERE isfinite(value) AND (r.model IS NULL OR r.model = d.model)
), failures AS (
    SELECT DISTINCT rule_id, device_id, opened_at
    FROM work_orders JOIN (SELECT DISTINCT rule_id, device_id FROM watched) USING (device_id)
    WHERE kind = 'failure'
), foretelling AS (
    FROM watched JOIN failures USING (rule_id, device_id)
    WHERE is_breach AND received_at < opened_at AND opened_at <= received_at + INTERVAL 48 HOURS
), leads AS (
    SELECT rule_id, (epoch_us(opened_at) - epoch_us(min(received_at))) / 3.6e9 AS hours
    FROM foretelling
    GROUP BY rule_id, device_id, opened_at
), counts AS (
    SELECT rule_id,
        (SELECT count(DISTINCT (device_id, received_at::DATE)) FROM watched
            WHERE rule_id = r.rule_id AND is_breach) AS n_warnings,
        (SELECT count(DISTINCT (device_id, received_at::DATE)) FROM foretelling
            WHERE rule_id = r.rule_id) AS n_confirmed,
        (SELECT count(*) FROM failures WHERE rule_id = r.rule_id) AS n_failures,
        (SELECT count(*) FROM leads WHERE rule_id = r.rule_id) AS n_foretold
    FROM alert_rules r
)
SELECT *, n_confirmed / nullif(n_warnings, 0) AS confirmed_share,
    n_foretold / nullif(n_failures, 0) AS foretold_share,
    (SELECT avg(hours) FROM leads WHERE rule_id = counts.rule_id) AS mean_lead_hours
FROM counts
