-- Messages from syslog, the Windows channels and the remaining audit records.
-- uses: linux_host_ingest, windows_host_ingest
WITH both_systems AS (
    SELECT 'Linux' AS os_type, *,
        nullif(regexp_extract(message, '^\w+\s+\d+\s+[\d:]+\s+\S+\s+(\S+?)[\[:]', 1), '') AS program
    FROM linux_host_ingest
    WHERE source_type = 'syslog'
    UNION ALL BY NAME
    SELECT 'Linux' AS os_type, *, 'auditd' AS program
    FROM linux_host_ingest
    WHERE audit_type NOT IN ('process', 'auth', 'account')
    UNION ALL BY NAME
    SELECT 'Windows' AS os_type, *, source_type AS program
    FROM windows_host_ingest
    WHERE class_uid = 6003
)
SELECT
    sha256(concat('host_system_events', strftime(timezone('UTC', event_time), '%Y-%m-%d %H:%M:%S'),
                  hostname, left(message, 256))) AS event_id,
    event_time, hostname, os_type, actor_name AS user_name, program, message
FROM both_systems
