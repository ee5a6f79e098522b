-- The ordered commands behind each user node and ssh target node.
-- uses: typed_commands, ssh_commands, ssh_session_commands
WITH first_calls AS (
    SELECT event_id AS ssh_event_id, target
    FROM ssh_commands
    QUALIFY row_number() OVER (PARTITION BY hostname, target ORDER BY event_time, event_id) = 1
), entries AS (
    SELECT
        hostname, event_id, event_time, command_line,
        'user:' || coalesce(user_name, 'unknown') || '@' || hostname AS node_id,
        coalesce(user_name, 'unknown') AS label,
        starts_with(command_line, 'ssh ') OR regexp_matches(command_line, '\bssh\s+-') AS is_ssh
    FROM typed_commands
    UNION ALL
    SELECT
        hostname, event_id, event_time, command_line,
        'ssh_target:' || target,
        remote.session_user || '@' || target_host || ' (SSH session)',
        is_nested_ssh
    FROM ssh_session_commands AS remote JOIN first_calls USING (ssh_event_id)
)
SELECT
    hostname,
    node_id,
    row_number() OVER (PARTITION BY hostname, node_id ORDER BY event_time, event_id) AS entry_number,
    label, event_time, command_line, is_ssh
FROM entries
