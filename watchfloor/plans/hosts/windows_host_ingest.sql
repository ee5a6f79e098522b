-- The Windows agent events, normalized.
-- uses: timed_host_events
WITH windows AS (
    SELECT *, event_code = 4720 OR event_code BETWEEN 4722 AND 4726 AS changes_account
    FROM timed_host_events
    WHERE source_type IN ('windows_security', 'windows_system', 'windows_application')
)
SELECT
    source_type,
    event_time,
    hostname,
    event_code,
    CASE WHEN source_type <> 'windows_security' THEN 6003 WHEN changes_account THEN 3001 ELSE 3002 END
        AS class_uid,
    CASE WHEN raw_text ILIKE '%audit success%' THEN 1 WHEN raw_text ILIKE '%audit failure%' THEN 2 ELSE 0 END
        AS status_id,
    nullif(regexp_extract(raw_text, 'Account Name:\s+(\S+)', 1), '') AS actor_name,
    nullif(regexp_extract(raw_text, 'Security ID:\s+(\S+)', 1), '') AS actor_uid,
    CASE
        WHEN windows.win_event_type <> 'unknown' THEN windows.win_event_type
        WHEN event_code IN (4624, 4625, 4634, 4647, 4648) THEN 'auth'
        WHEN event_code = 4688 THEN 'process'
        WHEN changes_account THEN 'account'
        ELSE 'system'
    END AS win_event_type,
    raw_text AS message
FROM windows
