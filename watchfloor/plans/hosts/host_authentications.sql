-- Logins, logouts, failures and escalations on Linux and Windows.
-- uses: linux_auth_parse, windows_host_ingest
WITH both_systems AS (
    SELECT 'Linux' AS os_type, * FROM linux_auth_parse
    UNION ALL BY NAME
    SELECT
        'Windows' AS os_type, event_time, hostname, event_code, status_id, message,
        actor_name AS user_name,
        nullif(regexp_extract(message, 'Source Network Address:\s+(\S+)', 1), '') AS source_ip,
        CASE WHEN event_code = 4648 THEN 'runas' WHEN event_code IN (4624, 4625) THEN 'console' ELSE 'unknown' END
            AS auth_method,
        CASE
            WHEN event_code IN (4624, 4648) THEN 'login'
            WHEN event_code = 4625 THEN 'failed_login'
            WHEN event_code IN (4634, 4647) THEN 'logout'
            ELSE 'unknown'
        END AS action
    FROM windows_host_ingest
    WHERE class_uid = 3002 AND (event_code IS NULL OR event_code IN (4624, 4625, 4634, 4647, 4648))
)
SELECT
    sha256(concat('host_authentications', strftime(timezone('UTC', event_time), '%Y-%m-%d %H:%M:%S'),
                  hostname, left(message, 256))) AS event_id,
    event_time, hostname, os_type, user_name, source_ip, auth_method, action,
    ['unknown', 'success', 'failure'][status_id + 1] AS status,
    event_code, message
FROM both_systems
