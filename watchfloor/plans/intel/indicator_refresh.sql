-- The current indicator table.
-- uses: indicator_versions
SELECT * EXCLUDE (version, clock)
FROM indicator_versions
WHERE version = 2
