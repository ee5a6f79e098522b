-- Changes to user accounts on Linux and Windows.
-- uses: linux_host_ingest, windows_host_ingest
WITH both_systems AS (
    SELECT
        'Windows' AS os_type, event_time, hostname, message,
        actor_name AS acting_user,
        nullif(regexp_extract(message, 'Target Account:[\s\S]*?Account Name:\s+(\S+)', 1), '') AS target_user,
        CASE event_code
            WHEN 4720 THEN 'create' WHEN 4722 THEN 'enable' WHEN 4723 THEN 'password_change'
            WHEN 4724 THEN 'password_reset' WHEN 4725 THEN 'disable' WHEN 4726 THEN 'delete'
        END AS action
    FROM windows_host_ingest
    WHERE class_uid = 3001
    UNION ALL
    SELECT
        'Linux', event_time, hostname, message,
        coalesce(actor_name, 'root'),
        nullif(regexp_extract(message, '(?:useradd|userdel|passwd|usermod|groupadd)\s+(?:\S+\s+)*?(\S+)$', 1), ''),
        CASE
            WHEN message ILIKE '%useradd%' THEN 'create'
            WHEN message ILIKE '%userdel%' THEN 'delete'
            WHEN message ILIKE '%passwd%' THEN 'password_change'
            WHEN message ILIKE '%usermod%' THEN 'update'
            WHEN message ILIKE '%groupadd%' THEN 'create'
        END
    FROM linux_host_ingest
    WHERE source_type = 'auth'
)
SELECT
    sha256(concat('host_account_changes', strftime(timezone('UTC', event_time), '%Y-%m-%d %H:%M:%S'),
                  hostname, left(message, 256))) AS event_id,
    event_time, hostname, os_type, acting_user, target_user, action
FROM both_systems
WHERE action IS NOT NULL
