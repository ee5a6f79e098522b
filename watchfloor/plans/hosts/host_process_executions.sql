-- Commands and processes from shell history, Linux audit and Windows.
-- uses: linux_host_ingest, windows_host_ingest
WITH recorded AS (
    SELECT
        'Linux' AS os_type, 'bash_history' AS recorder, event_time, hostname, message, 0 AS status_id,
        coalesce(
            nullif(regexp_extract(source_name, '/home/([^/]+)/\.bash_history', 1), ''),
            if(contains(source_name, '/root/.bash_history'), 'root', actor_name)) AS user_name,
        message AS command_line
    FROM linux_host_ingest
    WHERE source_type = 'bash_history'
    UNION ALL BY NAME
    SELECT
        'Linux' AS os_type, 'auditd_execve' AS recorder, event_time, hostname, message, status_id,
        actor_name AS user_name,
        coalesce(
            nullif(regexp_extract(message, 'exe="([^"]+)"', 1), ''),
            nullif(regexp_extract(message, 'exe=(\S+)', 1), '')) AS command_line,
        nullif(regexp_extract(message, 'ppid=(\d+)', 1), '') AS parent_process,
        try_cast(regexp_extract(message, '\bpid=(\d+)', 1) AS bigint) AS any_pid
    FROM linux_host_ingest
    WHERE audit_type = 'process'
    UNION ALL BY NAME
    SELECT
        'Windows' AS os_type, 'windows_process_creation' AS recorder, event_time, hostname, message, status_id,
        actor_name AS user_name,
        nullif(regexp_extract(message, 'New Process Name:\s+(\S+)', 1), '') AS command_line,
        nullif(regexp_extract(message, 'Creator Process Name:\s+(\S+)', 1), '') AS parent_process,
        try_cast(regexp_extract(message, 'New Process ID:\s+(0x[0-9a-fA-F]+)', 1) AS bigint) AS any_pid
    FROM windows_host_ingest
    WHERE win_event_type = 'process' OR event_code = 4688
)
SELECT
    sha256(concat('host_process_executions', strftime(timezone('UTC', event_time), '%Y-%m-%d %H:%M:%S'),
                  hostname, left(message, 256))) AS event_id,
    event_time, hostname, os_type, user_name, command_line, parent_process,
    try_cast(any_pid AS integer) AS pid,
    recorder AS source_type,
    ['unknown', 'success', 'failure'][status_id + 1] AS status
FROM recorded
