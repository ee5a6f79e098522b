-- The changes from the earlier alert table to the current one.
-- uses: alert_versions
WITH earlier AS (
    SELECT * EXCLUDE (version) FROM alert_versions WHERE version = 1
), later AS (
    SELECT * EXCLUDE (version) FROM alert_versions WHERE version = 2
), differing AS (
    SELECT *, if(alert_id IN (SELECT alert_id FROM later), 'update_preimage', 'delete') AS change_type
    FROM (FROM earlier EXCEPT FROM later)
    UNION ALL
    SELECT *, if(alert_id IN (SELECT alert_id FROM earlier), 'update_postimage', 'insert')
    FROM (FROM later EXCEPT FROM earlier)
)
SELECT
    alert_id, change_type, 2::bigint AS commit_version, severity, flow_count, total_bytes,
    first_seen_at, last_seen_at
FROM differing
