WITH RECURSIVE chains (site_id, above_id) AS (
    SELECT site_id, site_id FROM sites
    UNION
    SELECT c.site_id, parent_id
    FROM chains c JOIN sites s ON s.site_id = above_id
    WHERE parent_id IN (SELECT site_id FROM sites)
), places AS (
    SELECT c.site_id,
        max(above_id) FILTER ((parent_id IN (SELECT site_id FROM sites)) IS NOT true) AS root_id,
        CASE WHEN root_id IS NOT NULL THEN count(*)::INTEGER - 1 END AS depth
    FROM chains c JOIN sites s ON s.site_id = above_id
    GROUP BY c.site_id
), totals AS (
    SELECT above_id AS site_id, count(DISTINCT chains.site_id) AS n_sites,
        count(DISTINCT device_id) AS n_devices, count(DISTINCT reading_id) AS n_readings
    FROM chains LEFT JOIN devices USING (site_id) LEFT JOIN readings USING (device_id)
    GROUP BY above_id
)
SELECT * FROM places JOIN totals USING (site_id)
