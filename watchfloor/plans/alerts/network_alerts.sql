-- The current alert table.
-- uses: alert_versions
SELECT * EXCLUDE (version)
FROM alert_versions
WHERE version = 2
