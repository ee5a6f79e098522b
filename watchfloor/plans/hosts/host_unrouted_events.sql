-- Whether the agent events reach a silver table, and if not, why.
-- uses: linux_host_ingest, windows_host_ingest
WITH outcomes AS (
    SELECT source_type, hostname, CASE
        WHEN audit_type IN ('auth', 'account') THEN 'audit_unclaimed'
        WHEN source_type <> 'auth'
            OR NOT regexp_matches(message, '-- No entries --|Session \d+ logged out|Removed session \d+')
            OR regexp_matches(lower(message), 'useradd|userdel|passwd|usermod|groupadd') THEN 'routed'
        ELSE 'auth_noise' END AS outcome
    FROM linux_host_ingest
    UNION ALL
    SELECT source_type, hostname, CASE
        WHEN class_uid <> 3002 OR win_event_type = 'process' OR event_code IS NULL
            OR event_code IN (4624, 4625, 4634, 4647, 4648, 4688) THEN 'routed'
        ELSE 'windows_unclaimed' END
    FROM windows_host_ingest
    UNION ALL
    SELECT source_type, hostname, 'unknown_source'
    FROM host_events
    WHERE coalesce(source_type, '') NOT IN (
        'bash_history', 'auth', 'syslog', 'auditd', 'windows_security', 'windows_system', 'windows_application')
)
SELECT source_type, outcome, count(*) AS event_count, count(DISTINCT hostname) AS host_count
FROM outcomes
GROUP BY ALL
